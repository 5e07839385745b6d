"""DataFrame-to-DataFrame transformations: parsing, rating, fitting, scoring and serving."""
