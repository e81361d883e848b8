"""Token counts of documents, from the pieces of each distinct word.

A tokenizer that cuts texts at white space gives a word the same pieces
wherever it stands.  So each distinct word is encoded once, and a document's
count is the sum over its words.  No list of token ids is ever kept.

Words are very unevenly frequent.  The most frequent ones, a bounded number,
go to every task as a table; only the others, each in few documents, are
shuffled to a join with their counts.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.frames import stored
from affinity.llm.sums import most_common

COMMON_WORDS = 200_000
"""Most words that are sent to every task."""

ENCODED_AT_ONCE = 5_000


def _words(texts: pa.Array) -> list[list[bytes]]:
    """Words of each text, cut at ASCII white space; a null text has none."""
    return [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]


def distinct_words(docs: DataFrame) -> DataFrame:
    """(word, n_docs) of every word in ``docs`` (text)."""

    def count(batches):
        for batch in batches:
            found = Counter()
            for i in range(0, batch.num_rows, 500):
                for words in _words(batch.column(0).slice(i, 500)):
                    found.update(set(words))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n_docs"])

    return (docs.select("text").mapInArrow(count, "word binary, n_docs bigint")
            .groupBy("word").agg(F.sum("n_docs").alias("n_docs")))


def with_pieces(words: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add to ``words`` (word, n_docs) how many tokens the tokenizer makes of each.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library that every
    executor can open.  Begin and end tokens are not added; special tokens
    that stand in a text count as the library reads them.
    """

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for i in range(0, batch.num_rows, ENCODED_AT_ONCE):
                part = batch.slice(i, ENCODED_AT_ONCE)
                texts = [word.decode("utf-8", "replace") for word in part.column(0).to_pylist()]
                pieces = [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pieces, pa.int64())],
                                                 names=["word", "n_docs", "pieces"])

    return words.select("word", "n_docs").mapInArrow(encode, "word binary, n_docs bigint, pieces bigint")


def token_counts(docs: DataFrame, tokenizer_file: str, common_words: int = COMMON_WORDS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs`` (doc_id, text).

    Needs a tokenizer that never joins characters across ASCII white space and
    makes no tokens of it.  A null text counts as empty, with no bytes and no
    tokens.  Rows without doc_id or with a repeated one are counted one by one.
    """
    words = stored(with_pieces(distinct_words(docs), tokenizer_file), "word-pieces")
    most_docs_of_others, common = most_common(words.withColumnRenamed("n_docs", "n"), common_words)
    common = common.select("word", "pieces").toPandas()
    common = dict(zip(common["word"].map(bytes), common["pieces"].tolist()))

    schema = pa.schema({"row": pa.int64(), "doc_id": pa.int64(), "n_bytes": pa.int64(), "n": pa.int64(),
                        "word": pa.binary()})

    def count(batches):
        """A row with the tokens of a document's common words, and one with the frequency of each other word."""
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids, texts = part.column(0).to_pylist(), _words(part.column(1))
                sizes = [len(text or b"") for text in part.column(1).cast(pa.binary()).to_pylist()]
                rows, counts, others, times = [], [], [], []
                for words in texts:
                    tokens = 0
                    for word, n in Counter(words).items():
                        pieces = common.get(word)
                        if pieces is None:
                            others.append(word)
                            times.append(n)
                            rows.append(row)
                        else:
                            tokens += n * pieces
                    counts.append(tokens)
                    row += 1
                first, n, m = row - len(ids), len(ids), len(others)
                # A document's own row has a word that no text can hold, which spreads these rows over the join.
                own = [b" %d" % x for x in range(first, row)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*range(first, row), *rows], pa.int64()), pa.array(ids + [None] * m, pa.int64()),
                     pa.array(sizes + [None] * m, pa.int64()), pa.array(counts + times, pa.int64()),
                     pa.array(own + others, pa.binary())], schema=schema)

    parts = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "row bigint, doc_id bigint, n_bytes bigint, n bigint, word binary")
    others = words.where(F.col("n_docs") <= most_docs_of_others).select("word", "pieces")
    return (parts.join(others, "word", "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                 F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
            .drop("row"))
