"""Count tokens per document, to budget a training mix and find documents that are too long."""

from collections.abc import Sequence
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlake.llm.batches import map_texts, share
from cohortlake.llm.tokenizing import PART_BYTES, Tokenizer


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    part_bytes: int = PART_BYTES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `n_bytes` and `n_tokens` for each `text`. Both are 0 for null or empty texts.

    Texts are split into parts of about `part_bytes` at boundaries that preserve tokenization, and
    the parts are encoded in batches of similar byte size. Tasks output only the counts, and there
    is no shuffle. Rows are counted independently, so duplicate rows and null IDs need no special
    handling.
    """
    broadcast_tokenizer = share(documents.sparkSession, Tokenizer(tokenizer_path))

    def count_batch(texts: pa.Array) -> tuple:
        tokenizer = broadcast_tokenizer.value
        parts_by_text = [
            tokenizer.split(text, part_bytes) for text in texts.to_pylist()
        ]
        part_lengths = map(
            len, tokenizer.encode(list(chain.from_iterable(parts_by_text)))
        )
        token_counts = [
            sum(islice(part_lengths, len(parts))) for parts in parts_by_text
        ]
        return pc.binary_length(texts).to_numpy(), token_counts

    return map_texts(documents, count_batch, "n_bytes bigint, n_tokens bigint", keep)
