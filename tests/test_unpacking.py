"""Test that archives with many members are extracted in bounded memory."""

import gzip
import io
import tarfile
import tracemalloc

from widelogit.sources import unpacking


def measure_peak_read_memory(member_count):
    tar_buffer = io.BytesIO()
    with tarfile.open(fileobj=tar_buffer, mode="w") as tar:
        for index in range(member_count):
            tar.addfile(tarfile.TarInfo(f"part-{index}"))
    source = io.BytesIO(gzip.compress(tar_buffer.getvalue(), 1))
    tracemalloc.start()
    try:
        assert (
            sum(1 for _ in unpacking.members(source, unpacking.TAR_GZIP))
            == member_count
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_grow_with_member_count():
    assert measure_peak_read_memory(4000) < 1.5 * measure_peak_read_memory(1000)
