"""Re-export the Bloom filter shared by the corpus operators and the retail joins."""

from tillwise.frames.bloom import MOST_WORDS, BloomFilter

__all__ = ["MOST_WORDS", "BloomFilter"]
