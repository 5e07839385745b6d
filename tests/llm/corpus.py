"""Small corpora and helpers for testing the text operators. All text is synthetic."""

import html
import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti ing ly".split(),
    "fr": "eau ou é è ment oi ai eux ier elle que tre ré ç ê".split(),
    "de": "sch ein ung ge ver ü ä ö keit heit ch pf tz ß lich".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  two\twords\n",
    "no\u00a0break and\u2003em spaces are\x1fpart of words",
    "ÀÉÎ MiXeD İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "😀 𝔘𝔫𝔦 \x00 nul 漢字かな <|endoftext|> it's 12,5%",
    "x" * 30_000,
    "again and " * 40,
    "line\n\nline\n \nline\r\nline\n \n",
]
# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = (
    "content words spans positions row count rank part number found key _key host line_hash "
    "shard block root fingerprint script band kept payload headers"
).split() + ["a.b", "with space"]


def random_words(rng: Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: Random, count: int, lang: str = "en") -> str:
    return " ".join(random_words(rng, count, lang))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_article_text(page: str) -> str:
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position, (removed, added) = rng.randrange(len(words)), rng.choice(
            ["11", "10", "01"]
        )
        words[position : position + int(removed)] = [
            f"edit{rng.randrange(10**6)}"
        ] * int(added)
    return words


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_columns_ddl}"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.create_map(F.lit(1), F.lit(name)).alias(name) for name in CLASHING_COLUMNS),
    )


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
