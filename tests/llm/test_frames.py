import os
import subprocess
from unittest.mock import Mock

import pyarrow as pa
import pytest

from marketlake.llm import frames


@pytest.mark.parametrize(("heap_after", "collections"), [(100, 0), (200, 1)])
def test_gc_runs_only_when_heap_grows(spark, monkeypatch, heap_after, collections):
    mock_system = Mock()
    monkeypatch.setitem(vars(spark._jvm), "System", mock_system)
    monkeypatch.setattr(frames, "_heap_bytes", Mock(side_effect=[100, heap_after]))
    assert frames.settled(spark.range(3)).count == 3
    assert mock_system.gc.call_count == collections


def get_rss_mb(pid):
    return int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(pid)])) // 1024


def test_worker_releases_freed_memory_to_os(spark):
    def allocate_memory(batches):
        for _ in batches:
            one_mb_arrays = [pa.repeat(1, 1 << 17) for _ in range(200)]
            yield [[os.getpid()], [get_rss_mb(os.getpid())], [len(one_mb_arrays)]]

    df = spark.range(1, numPartitions=1)
    (worker_stats,) = frames.map_batches(
        df, allocate_memory, "process long, peak long, freed long"
    ).collect()
    assert get_rss_mb(worker_stats.process) < worker_stats.peak - worker_stats.freed / 2


def test_jvm_releases_freed_native_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100 << 10
    jvm_pid = spark._jvm.java.io.File("/proc/self").getCanonicalFile().getName()
    with frames._gc_on_heap_growth(spark):
        addresses = [platform.allocateMemory(block_size) for _ in range(2048)]
        for address in addresses:
            platform.setMemory(address, 1, block_size)
        # Keep some blocks allocated so the allocator cannot trim the heap on its own.
        in_use = addresses[63::64]
        for address in set(addresses).difference(in_use):
            platform.freeMemory(address)
        rss_before = get_rss_mb(jvm_pid)
    rss_after = get_rss_mb(jvm_pid)
    for address in in_use:
        platform.freeMemory(address)
    assert rss_after < rss_before - 100
