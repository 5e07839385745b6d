"""What the text operators run inside a task, on one bounded batch or one stream at a time."""
