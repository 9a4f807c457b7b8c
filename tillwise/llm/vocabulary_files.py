"""Locate and broadcast the vocabulary files of public tokenizers. The files only need to exist on the driver."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_FILE_BYTES = 64 * 2**20


def resolve_vocabulary_path(name: str) -> Path:
    """Return the path of a vocabulary file, resolving a relative `name` against `TOKENIZER_DIR`."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)


def broadcast_vocabulary(spark: SparkSession, name: str) -> Broadcast:
    """Broadcast the bytes of a vocabulary file to all executors."""
    path = resolve_vocabulary_path(name)
    if path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(path.read_bytes())
