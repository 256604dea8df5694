"""Web archives in the WARC 1.1 format, compressed with Zstandard and a shared dictionary."""

from bankloom.llm.warc.reader import read_archives, resolve_revisits
from bankloom.llm.warc.writer import write_archives

__all__ = ["read_archives", "resolve_revisits", "write_archives"]
