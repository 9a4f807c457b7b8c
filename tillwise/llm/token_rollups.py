"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each batch tokenizes only its own documents. It appends the difference between their new and previously recorded counts
to a ledger, then adds the aggregated deltas to the totals. Both outputs are written to a new directory and become
visible only once a small commit file references it. A partially written batch therefore does not affect the totals,
and a batch whose id is already committed is skipped. Concurrent writers are not supported.

A null source or language forms its own group. Null or empty text counts as a document with zero tokens. All rows in a
batch are counted, including duplicates; rows with the same id, or all with a null id, are replaced or deleted together.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    octet_length,
)

from tillwise.frames.scratch import materialize, materialize_with_aggregates
from tillwise.frames.small import union_by_name
from tillwise.llm.bloom import BloomFilter
from tillwise.llm.bpe import MULTILINGUAL_VOCABULARY, byte_pair_code, split_pieces
from tillwise.llm.documents import doc_id, map_texts, text
from tillwise.llm.vocabulary_files import broadcast_vocabulary, resolve_vocabulary_path
from tillwise.sources import files

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_bytes", "n_tokens")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_bytes long, n_tokens long"
_LEDGER_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def tokenizer_version(vocabulary: str) -> str:
    """Return the rank file's name plus a content digest, so that editing the file changes the version."""
    path = resolve_vocabulary_path(vocabulary)
    return f"{path.stem}@{hashlib.sha256(path.read_bytes()).hexdigest()[:8]}"


def count_tokens(
    docs: DataFrame, vocabularies: Sequence[str] = (MULTILINGUAL_VOCABULARY,)
) -> DataFrame:
    """Return one row per document and vocabulary with `doc_id`, `GROUP_COLUMNS` and `MEASURE_COLUMNS`."""
    broadcasts = {
        tokenizer_version(name): broadcast_vocabulary(docs.sparkSession, name)
        for name in vocabularies
    }
    count_cols = [f"tokens_{i}" for i in range(len(broadcasts))]

    def count_batch_tokens(texts: pa.Array) -> dict:
        pieces = split_pieces(texts)
        lengths = (
            byte_pair_code(ranks.value).merge(pieces.distinct)[1]
            for ranks in broadcasts.values()
        )
        return dict(zip(count_cols, map(pieces.total, lengths)))

    group_cols = (col(name).cast("string") for name in ("source", "lang"))
    input_df = docs.select(
        doc_id(),
        *group_cols,
        octet_length(text()).cast("long").alias("n_bytes"),
        text(),
    )
    wide_df = map_texts(
        input_df, count_batch_tokens, ", ".join(f"{name} long" for name in count_cols)
    )
    by_version = explode(
        map_from_arrays(lit(list(broadcasts)), array(*count_cols))
    ).alias("tokenizer", "n_tokens")
    counts_df = wide_df.select(
        "*", by_version, lit(1).cast("long").alias("n_documents")
    )
    return counts_df.select("doc_id", *GROUP_COLUMNS, *MEASURE_COLUMNS)


class TokenRollup:
    """An incremental token rollup stored in `folder`. It is empty until the first commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def totals(self) -> DataFrame:
        """Return the `MEASURE_COLUMNS` totals for each `GROUP_COLUMNS` combination that has documents."""
        return self._read("totals", self._commits()[-1:], _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, or False if `batch_id` was already committed.

        First, all counts for the `doc_id`s in `deleted` are removed; unknown ids are ignored. Then `counts`, as
        returned by `count_tokens`, is upserted by document id and tokenizer version.
        """
        commits = self._commits()
        if any(commit["batch_id"] == batch_id for commit in commits):
            return False
        empty_df = self._read("ledger", [], _LEDGER_SCHEMA)
        counts = (
            empty_df
            if counts is None
            else materialize(counts.select(*empty_df.columns))
        )
        reversals_df = self._undo(
            commits, counts, (empty_df if deleted is None else deleted).select(doc_id())
        )

        commit = {"batch_id": batch_id, "attempt": uuid.uuid4().hex}
        _sum_deltas(
            union_by_name([counts, reversals_df]), "doc_id", *GROUP_COLUMNS
        ).write.parquet(self._path("ledger", commit))
        deltas_df = self._read("ledger", [commit], _LEDGER_SCHEMA)
        _sum_deltas(
            union_by_name([self.totals(), deltas_df]), *GROUP_COLUMNS
        ).write.parquet(self._path("totals", commit))
        files.write_metadata_file(
            self._spark, self._note(len(commits)), json.dumps(commit) + "\n"
        )
        return True

    def compact(self) -> None:
        """Rewrite the ledger without entries that cancel out. Totals and committed batch ids are unchanged.

        Later batches then read one entry per live document and tokenizer instead of the full history.
        """
        commits = self._commits()
        commit = {"batch_id": None, "attempt": uuid.uuid4().hex, "whole_ledger": True}
        _sum_deltas(self._ledger(commits), "doc_id", *GROUP_COLUMNS).write.parquet(
            self._path("ledger", commit)
        )
        self.totals().write.parquet(self._path("totals", commit))
        files.write_metadata_file(
            self._spark, self._note(len(commits)), json.dumps(commit) + "\n"
        )

    def _ledger(self, commits: list[dict]) -> DataFrame:
        """Read the ledger entries, starting from the latest compaction."""
        start = max(
            (i for i, commit in enumerate(commits) if commit.get("whole_ledger")),
            default=0,
        )
        return self._read("ledger", commits[start:], _LEDGER_SCHEMA)

    def _undo(
        self, commits: list[dict], counts: DataFrame, deleted: DataFrame
    ) -> DataFrame:
        """Return negated ledger entries for updated and deleted documents, without shuffling the rest of the ledger."""
        keys_df = (
            union_by_name([counts.select("doc_id", "tokenizer"), deleted])
            .distinct()
            .toDF("id", "only_for")
        )
        keys_df, num_keys = materialize_with_aggregates(keys_df, count("*"))
        candidates_df, _ = BloomFilter.of(keys_df, col("id"), num_keys).divide(
            self._ledger(commits), col("doc_id")
        )
        entries_df = candidates_df.join(
            keys_df,
            expr("doc_id <=> id AND (tokenizer = only_for) IS NOT FALSE"),
            "left_semi",
        )
        return entries_df.withColumns({name: -col(name) for name in MEASURE_COLUMNS})

    def _commits(self) -> list[dict]:
        """Read the commit log in order. A file without a trailing newline is a partial write and is ignored."""
        commits = []
        while (
            content := files.read_metadata_file(self._spark, self._note(len(commits)))
        ).endswith("\n"):
            commits.append(json.loads(content))
        return commits

    def _read(self, table: str, commits: list[dict], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(self._path(table, commit) for commit in commits)
        )

    def _path(self, table: str, commit: dict) -> str:
        return f"{self._folder}/{table}/{commit['attempt']}"

    def _note(self, version: int) -> str:
        return f"{self._folder}/commits/{version:08}.json"


def _sum_deltas(deltas_df: DataFrame, *keys: str) -> DataFrame:
    """Sum signed deltas by `keys`, dropping groups whose measures all net to zero."""
    sums_df = deltas_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
    )
    return sums_df.filter(" OR ".join(f"{name} != 0" for name in MEASURE_COLUMNS))
