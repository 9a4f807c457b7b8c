"""Load a BPE rank file as a tiktoken encoding to use as a reference tokeniser."""

import base64
from functools import cache

import tiktoken

from tillwise.llm.bpe import MULTILINGUAL_VOCABULARY, SPLIT_PATTERN
from tillwise.llm.vocabulary_files import resolve_vocabulary_path


@cache
def library_code(name: str = MULTILINGUAL_VOCABULARY) -> tiktoken.Encoding:
    lines = map(bytes.split, resolve_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
