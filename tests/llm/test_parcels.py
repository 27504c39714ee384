import numpy as np
import pyarrow as pa
import pytest

from stockloom.llm import parcels
from tests.support import rows

SENDERS, RECEIVERS, RECORDS = 290, 300, 200


@pytest.mark.parametrize("max_direct, records_per_parcel", [(RECEIVERS, 1), (10, 10)])
def test_shuffle_delivers_exactly_once_and_relays_batch_records(
    spark, monkeypatch, max_direct, records_per_parcel
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_RECEIVERS", max_direct)
    codec = parcels.ShuffleCodec(RECEIVERS, number=np.uint16)
    receiver_ids = np.random.default_rng(0).integers(0, RECEIVERS, (SENDERS, RECORDS))
    packed = pa.concat_tables(
        codec.pack(sender, receivers, number=np.arange(RECORDS))
        for sender, receivers in enumerate(receiver_ids)
    )

    def unpack_group(group):
        senders, records = codec.unpack(group)
        record_ids = np.sort(senders * RECORDS + records["number"])
        return pa.table(
            {
                "receiver": group["receiver"][:1],
                "got": [record_ids],
                "parcels": [len(group)],
            }
        )

    grouped = codec.deliver(spark.createDataFrame(packed))
    actual = rows(
        grouped.applyInArrow(
            unpack_group, "receiver long, got array<long>, parcels long"
        )
    )
    assert [row[:2] for row in actual] == [
        (n, tuple(np.flatnonzero(receiver_ids == n))) for n in range(RECEIVERS)
    ]
    assert (
        max(len(packed), sum(row[2] for row in actual)) * records_per_parcel
        <= receiver_ids.size
    )
