import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from forgepulse.llm import joins
from forgepulse.llm.arrays import SortedKeyIndex, mix_bits
from forgepulse.llm.text import TextBlock, iter_text_blocks, with_text_columns
from tests.building import collect_sorted_tuples
from tests.llm.corpus import documents, create_df, collect_in_order


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aAbé1 \n\t.😀", max_size=12), min_size=1, max_size=5))
def test_word_offsets_codes_and_hashes_match_regex_tokenization(texts):
    block = TextBlock(texts)
    words = block.words()
    expected = [match for text in texts for match in re.finditer(r"\S+", text)]
    assert list(zip(*block.offsets(words), strict=True)) == [
        match.span() for match in expected
    ]
    for values, normalize in (
        (block.codes(words), str),
        (block.hashes(words), str.lower),
    ):
        pairs = {
            (normalize(match[0]), value)
            for match, value in zip(expected, values, strict=True)
        }
        assert len(pairs) == len(set(values)) == len({word for word, _ in pairs})


def test_blocks_preserve_text_boundaries_and_order():
    texts = ["a" * 50, None, "b", "c" * 7, "", "d" * 30]
    blocks = list(iter_text_blocks(pa.array(texts), block_bytes=10))
    assert len(blocks) > 1
    assert [text for block in blocks for text in block.texts] == [
        text or "" for text in texts
    ]


def test_sorted_key_index_finds_only_indexed_keys():
    clustered_keys = np.array([5, 3, 0, 4], np.uint64)
    keys = np.append(clustered_keys, mix_bits(np.arange(1_000)))
    assert SortedKeyIndex(keys).find(keys).tolist() == list(range(len(keys)))
    assert set(SortedKeyIndex(keys).find(np.array([1, 6, 2**64 - 1], np.uint64))) == {
        -1
    }
    assert set(SortedKeyIndex(keys[:0]).find(keys)) == {-1}


def test_filter_on_derived_column_evaluates_udf_once(spark, capsys):
    lengths_df = with_text_columns(
        documents(spark, ["ab", None]), "n long", lambda b: {"n": np.diff(b.bounds) - 1}
    )
    lengths_df.filter("n > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert collect_in_order(lengths_df, "n") == [2, 0]


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        with_text_columns(
            invalid_df, "copy string", lambda block: {"copy": block.texts}
        )
        .first()
        .copy
        == "a�b"
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    keys_df = spark.range(0, 6_000, 3)
    assert joins.build_bloom_filter(keys_df).passing(np.arange(6_000)).tolist() == list(
        range(0, 6_000, 3)
    )
    monkeypatch.setattr(joins, "MAX_FILTER_BITS", 4_096)
    saturated_filter = joins.build_bloom_filter(keys_df)
    assert saturated_filter.words.nbytes == 512
    assert set(saturated_filter.passing(np.arange(6_000))) > set(range(0, 6_000, 3))


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(500).withColumn(
        "key", expr("CASE WHEN id < 400 THEN 0 WHEN id < 499 THEN id END")
    )
    lookup_df = create_df(
        spark,
        [(0, "a"), (0, "b"), (450, "c"), (7, "d"), (None, "e")],
        "key long, value string",
    )
    for how in ("inner", "left"):
        assert collect_sorted_tuples(
            joins.salted_join(skewed_df, lookup_df, "key", "id", how)
        ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))
