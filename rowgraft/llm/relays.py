"""Multi-hop shuffle of packed records from many senders to many targets, in a few large blocks.

With one block per sender and target, a large corpus would leave only a record or two in each. The
fan-out of each sender is therefore bounded. When there are more targets than that, records pass
through relays, as in a butterfly network: each hop replaces one more digit of the sender id with a
digit of the target id. Each relay thus receives and sends about as much data as a single sender.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowgraft.llm.arrays import from_binary, run_offsets, splitmix64, to_binary
from rowgraft.llm.tasks import Batches, Columns, map_groups

FAN_OUT = 1024


@dataclass(frozen=True)
class ShuffleRoute:
    """A routing plan for roughly ``targets`` targets. ``fields`` maps record fields to dtypes.

    A block is a row with an ``address``, a ``batch``, a ``roster`` and its arrays serialized as
    bytes. If its records span several batches, the last column, ``batches``, holds each record's
    batch id. A row with a non-null ``roster`` has no records and is forwarded unchanged.
    """

    targets: int
    fields: Mapping[str, type]
    target_of: Callable[[list[np.ndarray], np.ndarray], np.ndarray]
    fan_out: int = FAN_OUT

    @property
    def relays(self) -> int:
        """The number of intermediate hops before a record reaches its target."""
        return next(
            hops for hops in range(64) if self.fan_out ** (hops + 1) >= self.targets
        )

    def parcels(
        self, sender: int, arrays: list[np.ndarray], batch_ids: np.ndarray | int
    ) -> Columns:
        """Pack records into blocks for the first hop, preserving their order within each block."""
        return self._packed(
            0, int(splitmix64(np.array([sender]))[0]), arrays, batch_ids
        )

    def delivered(self, blocks: DataFrame) -> DataFrame:
        """Route records through all relays and return blocks addressed to their final targets."""
        for hop in range(1, self.relays + 1):
            forward = partial(self._handed_on, hop)
            blocks = map_groups(blocks, "address", forward, blocks.schema)
        return blocks

    def unpacked(self, blocks: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
        """Deserialize blocks into their record arrays and the batch id of each record."""
        decoded = [
            from_binary(blocks[name], dtype) for name, dtype in self.fields.items()
        ]
        arrays = [values for values, _ in decoded]
        lengths = np.diff(decoded[0][1])
        if blocks["batch"].null_count:
            return arrays, from_binary(blocks["batches"], np.int64)[0]
        return arrays, np.repeat(blocks["batch"].to_numpy(), lengths)

    def _handed_on(self, hop: int, group: Batches) -> Iterator[Columns]:
        blocks = pa.concat_batches(list(group))
        if blocks["roster"].null_count:
            yield self._packed(
                hop, blocks["address"][0].as_py(), *self.unpacked(blocks)
            )
        else:
            yield blocks.columns

    def _packed(
        self,
        hop: int,
        sender: int,
        arrays: list[np.ndarray],
        batch_ids: np.ndarray | int,
    ) -> Columns:
        addresses = self.target_of(arrays, batch_ids)
        if hop < self.relays:
            radix = math.ceil(self.targets ** (1 / (self.relays + 1)))
            sender_modulus = radix ** (self.relays - hop)
            target_hashes = splitmix64(addresses) % np.uint64(
                radix ** (self.relays + 1)
            )
            addresses = (
                target_hashes.astype(np.int64) // sender_modulus * sender_modulus
                + sender % sender_modulus
            )
        order = np.argsort(addresses, kind="stable")
        offsets = run_offsets(addresses[order])
        block_addresses = addresses[order[offsets[:-1]]]
        nulls = [None] * (len(offsets) - 1)
        packed = [to_binary(values[order], offsets) for values in arrays]
        if isinstance(batch_ids, int):
            return [
                block_addresses,
                np.full(len(block_addresses), batch_ids),
                nulls,
                *packed,
                nulls,
            ]
        return [
            block_addresses,
            nulls,
            nulls,
            *packed,
            to_binary(batch_ids[order], offsets),
        ]
