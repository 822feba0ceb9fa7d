"""Small test corpora. All texts, hosts and vectors are synthetic."""

import random

import numpy as np

from editscreen.llm.tasks import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

SYLLABLES = {
    "aa": "ka ri to mu se na lo pi".split(),
    "bb": "sch ung ver ein ach ber zu ö".split(),
    "cc": "ción ña que ll do es ja mi".split(),
    "dd": "жи ло ва ни ко ре ту да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "two words",
    "It's  DONE,\r\n\r\n isn't it?  ",
    "12 345 !!! ???",
    "İstanbul ΟΔΟΣ straße e\u0301 \u0301a 漢字かな 🙂🙂",
    "a\u00a0b \u2003 c\x0bd\x0ce \x1c f\x85g \x00 h",
    "<|endoftext|> is plain text",
]


def generate_text(seed, num_words, lang="aa", syllables=None):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng, syllables = random.Random(seed), syllables or SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def make_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return create_local_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(
        partitions
    )


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows including a null ID, a duplicate row, a duplicate ID and a very long text."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(20, 60_000)),
        (21, generate_text(21, 40)),
    ]
    return [
        *rows,
        rows[-1],
        (21, generate_text(22, 30)),
        (None, generate_text(23, 30)),
        (-5, generate_text(24, 30)),
    ]


def with_clashing_columns(df, *column_names):
    """Add columns whose names collide with those an operator creates."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def vectors(spark, rows, element_type="DOUBLE"):
    records = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return create_local_dataframe(
        spark, records, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    ).coalesce(3)


def reference_top_k(embeddings, query_ids, k):
    """Return top-k ``(query_id, rank, vec_id, score)`` rows by exact dot product. ``embeddings`` is keyed by ID."""
    result = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(embeddings[query_id], vec))
            for i, vec in embeddings.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        result += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return result


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
