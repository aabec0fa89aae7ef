import numpy as np
import pyarrow as pa
import pytest

from staywatch.llm import packets
from staywatch.sources.workspace import distribute_package, staged


@pytest.mark.parametrize("width", [1, 7, 50])
def test_exchange_processes_complete_buckets_and_preserves_record_order(spark, width):
    rng = np.random.default_rng(0)
    sender_keys = {n << 32: np.sort(rng.integers(0, 500, n * 9)) for n in range(30)}
    batches = [
        packets.build_packets(sender, keys // 10, keys, width)
        for sender, keys in sender_keys.items()
    ]

    def count_occurrences(content):
        _, inverse, counts = np.unique(
            content.view(int), return_inverse=True, return_counts=True
        )
        return counts[inverse]

    distribute_package(spark)
    packets_df = spark.createDataFrame(pa.Table.from_batches(batches))
    responses = sorted(
        packets.exchange_packets(packets_df, count_occurrences, width, staged).collect()
    )
    key_counts = np.bincount(np.concatenate(list(sender_keys.values())))
    for sender, keys in sender_keys.items():
        received = b"".join(row.content for row in responses if row.sender == sender)
        assert received == key_counts[keys].tobytes()


def test_packets_stay_full_with_millions_of_buckets():
    n_buckets = 9_000_000
    buckets = np.sort(np.random.default_rng(0).integers(0, n_buckets, 300_000))
    assert (
        len(
            packets.build_packets(
                0, buckets, buckets, packets.buckets_per_packet(n_buckets)
            )
        )
        == 3_000
    )
