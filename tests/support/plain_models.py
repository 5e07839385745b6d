"""Python reference ratings, least squares and recommendation checks for testing the Spark jobs."""

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from statistics import fmean

import numpy as np

from tests.support.compare import read_table_rows

Rating = tuple[int, int, float]


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def pair_of(event: dict) -> tuple[int, int]:
    return event["base_consumer"]["consumer_id"] or 0, event["product_id"]


def is_deletion(event: dict) -> bool:
    return event["order_element_change_type"] == "DELETION"


def is_test(event: dict) -> bool:
    return (
        int(hashlib.md5((event["event_id"] or "").encode()).hexdigest()[:8], 16) % 100
        >= 80
    )


def extract_ratings(events: Iterable[dict]) -> list[Rating]:
    return [(*pair_of(event), event["base_consumer"]["rating"]) for event in events]


def rated(events: list[dict], running_max_key: Callable | None = None) -> list[dict]:
    """Return one period's valid events with their ratings set.

    Preferences are normalised by each product's maximum. If ``running_max_key`` is given, use a
    running maximum in list order instead, partitioned by product and that key.
    """
    pair_counts = Counter(map(pair_of, events))
    consumer_counts = Counter(pair_of(event)[0] for event in events)
    max_preferences = defaultdict(float)

    def compute_preference_and_update_max(event: dict) -> tuple[np.float32, np.float32]:
        consumer_id, product_id = pair_of(event)
        preference = math.log(
            1 + pair_counts[consumer_id, product_id] / consumer_counts[consumer_id]
        )
        partition_key = (
            product_id,
            running_max_key(event) if running_max_key else None,
        )
        max_preferences[partition_key] = max(max_preferences[partition_key], preference)
        return np.float32(preference), np.float32(max_preferences[partition_key])

    def compute_rating(event: dict) -> int:
        if is_deletion(event):
            return 1
        preference, max_preference = compute_preference_and_update_max(event)
        return math.ceil(np.float32(5) * (preference / max_preference))

    if not running_max_key:
        for event in events:
            compute_rating(event)
    return [
        e | {"base_consumer": e["base_consumer"] | {"rating": compute_rating(e)}}
        for e in events
    ]


def rate_events_by_month(events: list[dict]) -> dict[str, list[dict]]:
    return {
        month: rated(rows)
        for month, rows in group_by(events, lambda e: e["log_month"]).items()
    }


def group_by_segment(events: Iterable[dict]) -> dict[tuple[str, str], list[dict]]:
    segments = defaultdict(list)
    for event in events:
        segments["general", "all"].append(event)
        segments["organization", str(event["organization_id"])].append(event)
        if date_block := event["event_date_block"]:
            segments["weekday", str(date_block["week_day"] or 0)].append(event)
            if date_block["time_of_day"] is not None:
                segments["time_of_day", date_block["time_of_day"]].append(event)
    return dict(segments)


def segment_of(row: dict) -> tuple[str, str]:
    return row["segment_type"], row["segment_value"]


def read_saved_vectors(
    data_dir: str, entity_type: str
) -> dict[tuple[str, str], dict[int, np.ndarray]]:
    segments = group_by(read_table_rows(data_dir, f"{entity_type}_factors"), segment_of)
    return {
        segment: {row[f"{entity_type}_id"]: np.array(row["features"]) for row in rows}
        for segment, rows in segments.items()
    }


def solve_least_squares(
    ratings: Iterable[Rating], fixed_factors: dict, regularisation: float = 0.01
) -> dict:
    """Solve regularised least squares for each entity's factor vector (one ALS half-step).

    Ratings are ``(entity_id, other_id, rating)``, and ``fixed_factors`` is keyed by ``other_id``.
    """
    factors = {}
    for entity_id, rows in group_by(
        (r for r in ratings if r[1] in fixed_factors), lambda r: r[0]
    ).items():
        design = np.array([fixed_factors[other_id] for _, other_id, _ in rows])
        ridge = regularisation * len(rows) * np.eye(design.shape[1])
        targets = [rating for _, _, rating in rows]
        factors[entity_id] = np.linalg.solve(
            design.T @ design + ridge, design.T @ targets
        )
    return factors


def mean_rating_by_pair(ratings: Iterable[Rating]) -> dict[tuple[int, int], float]:
    ratings_by_pair = group_by(ratings, lambda rating: rating[:2])
    return {
        pair: fmean(rating for _, _, rating in rows)
        for pair, rows in ratings_by_pair.items()
    }


def rms(errors: Iterable[float]) -> float:
    return math.sqrt(fmean(error**2 for error in errors))


def assert_valid_recommendations(
    recommendations: dict[tuple, dict], ratings_by_model: dict, complete: bool = True
) -> None:
    """Validate recommendation rows, keyed by (model, consumer), against each model's ratings."""
    mean_ratings = {
        model: mean_rating_by_pair(rows) for model, rows in ratings_by_model.items()
    }
    catalogs = {
        model: {product for _, product in pairs}
        for model, pairs in mean_ratings.items()
    }
    if complete:
        assert set(recommendations) == {
            (model, c) for model, pairs in mean_ratings.items() for c, _ in pairs
        }
    abs_errors = []
    for (model, consumer), row in recommendations.items():
        scores = {
            entry["product_id"]: entry["rating"] for entry in row["recommendations"]
        }
        assert row["list_size"] == len(row["recommendations"]) == len(scores)
        assert len(scores) == min(10, len(catalogs[model]))
        assert set(scores) <= catalogs[model]
        assert all(map(math.isfinite, scores.values()))
        assert list(scores.values()) == sorted(scores.values(), reverse=True)
        rated_products = (
            product for product in scores if (consumer, product) in mean_ratings[model]
        )
        abs_errors += [
            abs(scores[product] - mean_ratings[model][consumer, product])
            for product in rated_products
        ]
    assert fmean(abs_errors) < 0.5


def index_by_unique_key(rows: Iterable[dict], key: Callable) -> dict:
    """Index rows by ``key``, asserting that each key is unique."""
    groups = group_by(rows, key)
    assert all(len(group) == 1 for group in groups.values())
    return {group_key: group[0] for group_key, group in groups.items()}
