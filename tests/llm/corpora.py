"""Small test corpora. All words and texts are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 ...",
    "\0 nul \x1f \x85 \xa0 \u2028",
    "İSTANBUL Straße ǅ 🙂🙂 漢字 e\u0301",
    "unbroken" * 20_000,
    "again " * 120_000,
]


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        [edited[position]] = random_words(rng, 1)
    return edited


def make_text_df(spark, texts: dict[int, str | None]):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = split_words((text or "").lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    }


def brute_force_clusters(items: dict, is_match) -> list[tuple[int, int, int]]:
    """Compare all pairs and return (id, smallest id in its connected component, degree) for each item."""
    neighbours = {
        a: [b for b in items if a != b and is_match(items[a], items[b])] for a in items
    }
    cluster_ids = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = start
                stack += neighbours[node]
    return [(node, cluster_ids[node], len(neighbours[node])) for node in items]
