"""Access archive files from executors, on any filesystem that PyArrow supports."""

from urllib.parse import unquote, urlsplit

from pyarrow import fs

# Map Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a percent-encoded URI to a filesystem and a path within it."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    scheme = _SCHEME_ALIASES.get(parts.scheme, parts.scheme)
    return fs.FileSystem.from_uri(parts._replace(scheme=scheme).geturl())
