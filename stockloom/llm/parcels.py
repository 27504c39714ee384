"""Batch many small records into few shuffle rows, for any number of sending and receiving groups.

Per-row shuffle overhead far exceeds a record of a few bytes, so each sender packs its records into one row (a parcel)
per receiver. Parcels shrink as the number of receivers grows, so above a threshold the shuffle runs in two stages:
senders and receivers are bucketed into teams, and one relay per pair of teams repacks the records sent between them.
With a team size of the square root of the receiver count, a relay holds about as many records as a single sender.
"""

from collections.abc import Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from stockloom.llm.arrays import binary_array, lengths_to_offsets, raw_bytes, runs

MAX_DIRECT_RECEIVERS = 1 << 15

Records = dict[str, np.ndarray]


class ShuffleCodec:
    """Shuffles records from numbered groups to group ids below `n_receivers`. `fields` maps names to NumPy types.

    Each sending group returns the output of `pack`, which matches `schema`. Each group from `deliver` calls `unpack`.
    """

    def __init__(self, n_receivers: int, **fields: type):
        self.team_size = (
            1 if n_receivers <= MAX_DIRECT_RECEIVERS else isqrt(n_receivers - 1) + 1
        )

        # A relayed parcel has a team as its sender or receiver, so each record stores the member index within that team.
        self.fields = (
            fields
            if self.team_size == 1
            else fields | {"member": np.min_scalar_type(self.team_size)}
        )
        self.schema = ", ".join(
            [
                "sender long",
                "receiver long",
                *(f"{name} binary" for name in self.fields),
            ]
        )

    def pack(
        self, sender: int, receivers: np.ndarray, **records: np.ndarray
    ) -> pa.Table:
        """Pack one sender's records into parcels, given each record's receiver and field values."""
        teams, members = np.divmod(receivers, self.team_size)
        return self._wrap(sender, teams, records | {"member": members})

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Group the parcels from all senders by `receiver`, routing them through relays if needed."""
        if self.team_size > 1:
            relays = parcels.withColumn(
                "team", expr(f"sender div {self.team_size}")
            ).groupBy("team", "receiver")
            parcels = relays.applyInArrow(lambda table: self._relay(table), self.schema)
        return parcels.groupBy("receiver")

    def unpack(self, parcels: pa.Table) -> tuple[np.ndarray, Records]:
        """Return the sender and field values of each record in one receiver's parcels, in no particular order."""
        teams, records = self._unwrap(parcels)
        return teams * self.team_size + records.pop("member", 0), records

    def _relay(self, parcels: pa.Table) -> pa.Table:
        senders, records = self._unwrap(parcels)
        receivers = parcels["receiver"][0].as_py() * self.team_size + records[
            "member"
        ].astype(np.int64)
        teams, members = np.divmod(senders, self.team_size)
        return self._wrap(teams[0], receivers, records | {"member": members})

    def _wrap(
        self, sender: int, receivers: np.ndarray, records: Mapping[str, np.ndarray]
    ) -> pa.Table:
        order = np.argsort(receivers, kind="stable")
        run_starts, sizes = runs(receivers[order])
        routing_keys = {
            "sender": np.full(len(run_starts), sender),
            "receiver": receivers[order[run_starts]],
        }
        columns = (
            (name, records[name].astype(dtype)[order])
            for name, dtype in self.fields.items()
        )
        return pa.table(
            routing_keys
            | {
                name: binary_array(values, lengths_to_offsets(sizes))
                for name, values in columns
            }
        )

    def _unwrap(self, parcels: pa.Table) -> tuple[np.ndarray, Records]:
        records = {}
        for name, dtype in self.fields.items():
            data, offsets = raw_bytes(parcels[name])
            records[name], sizes = (
                data.view(dtype),
                np.diff(offsets) // np.dtype(dtype).itemsize,
            )
        return parcels["sender"].to_numpy().repeat(sizes), records
