"""Stream a gzip or tar.gz archive, with memory usage independent of the archive's size."""

import codecs
import io
import tarfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

GZIP = "gz"
TAR_GZIP = "tar.gz"

CHUNK_BYTES = 1 << 20

# Errors raised when reading a corrupt archive. Storage errors are excluded: they must fail the
# task, so that Spark retries it instead of recording the archive as damaged.
CORRUPT_ARCHIVE_ERRORS = (zlib.error, tarfile.TarError, EOFError)


def members(
    source: BinaryIO, archive_format: str
) -> Iterator[tuple[str | None, BinaryIO]]:
    """Yield ``(name, stream)`` for each regular file, then verify the rest of the archive."""
    decompressed = io.BufferedReader(_StrictGzipReader(source))
    if archive_format == GZIP:
        yield None, decompressed
    elif archive_format == TAR_GZIP:
        with tarfile.open(
            fileobj=decompressed,
            mode="r|",
            tarinfo=_StrictTarInfo,
            encoding="utf-8",
            errors="replace",
        ) as tar:
            for member in iter(tar.next, None):
                # tarfile caches every header even in streaming mode; clear them to bound memory.
                tar.members.clear()
                if member.isfile():
                    yield member.name, tar.extractfile(member)
    else:
        raise ValueError(f"unknown packing {archive_format!r}")
    count_remaining_bytes(decompressed)


def count_remaining_bytes(stream: BinaryIO) -> int:
    """Read a stream to EOF and return the number of bytes read."""
    return sum(len(chunk) for chunk in iter(lambda: stream.read(CHUNK_BYTES), b""))


def iter_line_batches(stream: BinaryIO) -> Iterator[list[str]]:
    """Yield batches of lines from a UTF-8 stream, splitting on LF, CRLF and CR."""
    utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    decoder = io.IncrementalNewlineDecoder(utf8_decoder, translate=True)
    # A line that spans chunks is joined only once it ends, so that each part is copied once.
    line_parts, at_eof = [], False
    while not at_eof:
        chunk = stream.read(CHUNK_BYTES)
        at_eof = not chunk
        *lines, remainder = decoder.decode(chunk, at_eof).split("\n")
        if lines:
            lines[0], line_parts = "".join([*line_parts, lines[0]]), []
        line_parts.append(remainder)
        if at_eof and any(line_parts):
            lines.append("".join(line_parts))
        if lines:
            yield lines


class _StrictGzipReader(io.RawIOBase):
    """Decompresses one or more concatenated gzip members, rejecting truncated or extra data."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._member = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            if self._member.eof:
                compressed = self._member.unused_data or self._source.read(
                    io.DEFAULT_BUFFER_SIZE
                )
                if not compressed:
                    return 0
                self._member = zlib.decompressobj(zlib.MAX_WBITS | 16)
            else:
                compressed = self._member.unconsumed_tail or self._source.read(
                    io.DEFAULT_BUFFER_SIZE
                )
            if decompressed := self._member.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not self._member.eof:
                raise EOFError("the gzip data is cut short")


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt or missing header, which ``tarfile`` would treat as end of archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except (tarfile.HeaderError, ValueError) as error:
            raise tarfile.ReadError(str(error)) from error
