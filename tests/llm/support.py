"""Test corpus builders and pure-Python reference implementations. All texts are synthetic."""

import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """row key item size block shard digest content score kept runs cut ids part words lines
    n_words text_hash training bounds found removed component_id _route a.b""".split()

EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "  two  spaces \n\n and lines ",
    "a \xa0 \xa0 b   c\x85 d\x1c e 　",
    "Straße İstanbul ΣΊΣΥΦΟΣ привет 你好，世界 こんにちは 🙂👍🏽 \U0010ffff",
    "it's 1,234.5% <s> <0x41> <|endoftext|> \x00 ﬁ",
    "x" * 700,
    "the" * 300 + " " * 90 + "=" * 200,
]


def documents(spark, rows=(), clashing=False):
    """Create a documents DataFrame from rows or from a dict of texts keyed by ``doc_id``."""
    df = create_df(
        spark, DOCUMENTS_SCHEMA, rows.items() if isinstance(rows, dict) else rows
    )
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_numbered_text(prefix, count, start=0):
    """Return a text of ``count`` distinct words, such as ``a0 a1 a2``."""
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lowered_words(text):
    return split_words((text or "").encode().lower().decode())


def shingle_set(words, width):
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[i : i + width]) for i in starts)


def reference_connected_components(sets, threshold_percent):
    """Map each key to the minimum key in its connected component of the Jaccard similarity graph.

    Every pair of sets that shares at least one element is compared.
    """
    inverted_index = defaultdict(list)
    component_ids = {key: key for key in sets}
    for key, elements in sets.items():
        for element in elements:
            inverted_index[element].append(key)
    pairs = {
        pair
        for keys in set(map(tuple, inverted_index.values()))
        for pair in combinations(keys, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_near_duplicates(rng, families, size, length):
    """Generate texts by slightly mutating earlier ones, so many pairs are near the threshold."""
    texts = []
    for family in range(families):
        variants = [make_numbered_text(f"f{family}w", length).split()]
        for _ in range(size):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(3)] = rng.choices(
                    "xyz", k=rng.randrange(2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts))
