"""Test that a worker releases freed memory to the OS after processing a batch of texts."""

import os
import platform
from pathlib import Path

import pyarrow as pa
import pytest

from modelyard.llm.words import iter_bounded_slices


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc can be asked to trim its heap"
)
def test_freed_memory_is_released_despite_heap_fragmentation():
    for _ in iter_bounded_slices(pa.array(["one text"])):
        buffers = [b"x" * (50_000 + extra_bytes) for extra_bytes in range(2000)]
        retained_buffers = buffers[::100] + buffers[-1:]
        peak_rss = get_rss_bytes()
        del buffers
    assert retained_buffers and get_rss_bytes() < peak_rss - 80_000_000
