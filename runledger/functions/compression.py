"""Gzip decompression for binary columns, which Spark has no built-in function for."""

import gzip
import zlib


def gunzip_text(body: bytes | None) -> str | None:
    """Decompress all gzip members and decode them as UTF-8, or return ``None`` if any part is unreadable.

    Null, empty, uncompressed or truncated input, bad checksums and invalid UTF-8 all return ``None``, so
    the text is never partial and one corrupt file never fails a job.
    """
    try:
        return gzip.decompress(body).decode("utf-8") if body else None
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None
