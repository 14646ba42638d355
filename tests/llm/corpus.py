"""Builders for small test corpora. All texts, names and numbers in these tests are synthetic."""

import random

from forgepulse.session import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count, seed):
    return " ".join(words(count, seed))


def create_df(spark, rows, schema):
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_small_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def collect_by_id(df, column):
    table = df.select("doc_id", column).toArrow()
    return dict(
        zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True)
    )


def collect_in_order(df, column):
    """Collect a column ordered by ``doc_id``, which matches the input order of ``documents``."""
    return [value for _, value in sorted(collect_by_id(df, column).items())]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "\x00 nul\x00",
    "İß ǅ ﬁ １ 😀😀 日本語のテキスト",
    "no break separator\x0bvertical\x0cfeed\r\nline",
    "x" * 3_000,
    "\n\nsame\nsame\n \n \nsame \n",
]

# Column names used by the operators, which must not confuse same-named input columns with their own.
CONFLICTING_COLUMNS = "id row score kept label draw salt size digest words window key redacted n_tokens class_id".split()


def with_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*",
        *(f"'theirs' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `odd.name`",
    )
