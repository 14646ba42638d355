"""Encode documents to SentencePiece token IDs and decode them. None of these operators shuffles."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from forgepulse.llm.arrays import from_list_array, to_list_array
from forgepulse.llm.pieces import SPACE_MARK, PieceModel
from forgepulse.llm.text import Columns, TextBlock, with_text_columns

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is encoded once per block, so larger blocks are more efficient.
BLOCK_BYTES = 1 << 20


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


@cache
def load_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece ``.model`` file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    The model must have byte fallback and apply no normalisation other than escaping spaces and adding
    a leading space. Only the driver needs the file and the ``sentencepiece`` package.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    probe_text = " Aﬁ\t  １\n"
    if processor.normalize(probe_text) != f" {probe_text}".replace(" ", SPACE_MARK):
        raise ValueError(f"{path} normalises its texts, which is not supported.")
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback.")

    vocab_ids = range(len(processor))
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    piece_to_id = {
        processor.id_to_piece(i): i
        for i in vocab_ids
        if not any(check(i) for check in special_checks)
    }
    id_to_bytes = {
        i: piece.replace(SPACE_MARK, " ").encode() for piece, i in piece_to_id.items()
    }
    id_to_bytes |= {i: bytes([value]) for value, i in enumerate(byte_ids)}
    return PieceModel(
        piece_to_id,
        [processor.get_score(i) for i in vocab_ids],
        [id_to_bytes.get(i) or processor.decode([i]).encode() for i in vocab_ids],
        byte_ids,
        is_bpe=not _is_unigram(processor),
    )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to the original text).

    The IDs match SentencePiece's output for the full text, without BOS and EOS tokens. As in
    SentencePiece, U+2581 is indistinguishable from a space, which is the only case where ``round_trip``
    is false. Null and empty texts have no tokens. Duplicate rows are encoded identically, empty input
    returns no rows, and existing columns with the same names are overwritten.
    """

    def encode_block(block: TextBlock) -> Columns:
        ids, offsets = model.encode(block.texts)
        round_trip = [
            text == decoded
            for text, decoded in zip(
                block.texts, model.decode(ids, offsets), strict=True
            )
        ]
        return {
            "token_ids": to_list_array(ids, offsets),
            "n_tokens": np.diff(offsets),
            "round_trip": round_trip,
        }

    return with_text_columns(
        docs,
        "token_ids array<int>, n_tokens long, round_trip boolean",
        encode_block,
        BLOCK_BYTES,
    )


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens`` as ``encode_documents`` does, without returning the token IDs to Spark."""

    def count_block_tokens(block: TextBlock) -> Columns:
        return {"n_tokens": np.diff(model.encode(block.texts)[1])}

    return with_text_columns(docs, "n_tokens long", count_block_tokens, BLOCK_BYTES)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``text``, decoded from ``token_ids``.

    A null or empty array decodes to an empty string, and null IDs are skipped. An out-of-vocabulary ID
    fails the job, since it means that the text was encoded with a different model.
    """

    @arrow_udf("string")
    def decode(token_lists: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(token_lists)
        return pa.array(model.decode(ids.to_numpy(), offsets), pa.string())

    return encoded_df.withColumn("text", decode(array_compact("token_ids")))
