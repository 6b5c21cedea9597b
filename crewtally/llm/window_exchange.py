"""Detect duplicate windows across corpus blocks using a multi-hop shuffle with bounded fan-out.

A window is identified by a *route* (routing key) and a *fingerprint*. Each *station* (a logical
partition, initially a block) deduplicates its windows and sends one request row of fingerprints to
one station per leading route digit. After the last digit, all copies of a window are co-located.
Responses follow the reverse path, with one bit per fingerprint.

Regardless of corpus size, a station therefore sends and receives at most ``fan_out`` rows, and a
window that occurs in every block adds at most one fingerprint to each row.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from crewtally.llm.support.arrays import (
    to_binary_array,
    sizes_to_offsets,
    changes,
    concat_ranges,
)
from crewtally.llm.support.words import text_bytes

# One request per block carries a payload in ``note``, which the response echoes back.
REQUEST_SCHEMA = "sender int, station int, note binary, routes binary, fingerprints binary, ids binary"
_RESPONSE_SCHEMA = "sender int, station int, note binary, bits binary"


@dataclass(frozen=True)
class Exchange:
    """A multi-hop routing plan that co-locates duplicate windows at the same station."""

    fan_out: int
    stations: int
    tasks: int
    hops_left: int
    #: If true, look for a smaller id with 64-bit fingerprints; else any other owner with 32-bit.
    is_exact: bool = False

    @classmethod
    def between(cls, n_blocks: int, max_fan_out: int, tasks: int) -> "Exchange":
        """Create the exchange with the fewest hops that has a station for every block."""
        hops = max(math.ceil(math.log(n_blocks, max_fan_out)), 1)
        fan_out = next(n for n in range(1, max_fan_out + 2) if n**hops >= n_blocks)
        return cls(fan_out, fan_out**hops, tasks, hops)

    @property
    def onward(self) -> "Exchange":
        return replace(self, hops_left=self.hops_left - 1)

    @property
    def route_count(self) -> int:
        return self.fan_out**self.hops_left

    @property
    def route_type(self) -> np.dtype:
        return np.min_scalar_type(self.route_count - 1)

    @property
    def fingerprint_type(self) -> type:
        return np.uint64 if self.is_exact else np.uint32

    def grouped(self, df: DataFrame, station_col: str) -> GroupedData:
        """Group rows by station, assigning the equally sized stations to tasks round-robin."""
        return df.repartitionById(self.tasks, station_col).groupBy(station_col)

    def answers(self, requests: DataFrame) -> GroupedData:
        """Return responses to this exchange's :meth:`Windows.questions`, grouped by sender."""
        next_hop = self.onward

        def group_requests() -> GroupedData:
            aliased_cols = (requests[name].alias(name) for name in requests.columns)
            return self.grouped(requests.select(*aliased_cols), "station")

        if next_hop.hops_left:
            forwarded_df = group_requests().applyInArrow(
                lambda req: _forward_requests(next_hop, req), REQUEST_SCHEMA
            )
            cogrouped = group_requests().cogroup(next_hop.answers(forwarded_df))
            responses_df = cogrouped.applyInArrow(
                lambda req, resp: _build_responses(next_hop, req, resp),
                _RESPONSE_SCHEMA,
            )
        else:
            responses_df = group_requests().applyInArrow(
                lambda req: _build_responses(next_hop, req, None), _RESPONSE_SCHEMA
            )
        return self.grouped(responses_df, "sender")


class Windows:
    """The windows at one station. Duplicates are looked up once, under their smallest owner id."""

    def __init__(
        self,
        exchange: Exchange,
        routes: np.ndarray,
        fingerprints: np.ndarray,
        owners: np.ndarray,
    ):
        self._exchange = exchange
        digits, next_routes = np.divmod(
            routes.astype(np.uint32), exchange.onward.route_count
        )
        # 64-bit sort key: the next digit, then as many route and fingerprint bits as fit below it.
        low_bits = 64 - exchange.fan_out.bit_length()
        sort_keys = (fingerprints ^ next_routes.astype(np.uint64) << 32) & (
            (1 << low_bits) - 1
        )
        sort_keys |= digits.astype(np.uint64) << low_bits
        self._order = np.argsort(sort_keys)
        self._firsts = np.flatnonzero(changes(sort_keys[self._order]))
        self._owners = owners[self._order]
        self._parts = digits, next_routes, fingerprints

    def questions(self, sender: int, payload: bytes | None = None) -> pa.Table:
        exchange = self._exchange
        unique_indices = self._order[self._firsts]
        digits, next_routes, fingerprints = self._parts
        digits = digits[unique_indices]
        offsets = np.append(np.flatnonzero(changes(digits)), len(digits))
        stations = sender * exchange.fan_out % exchange.stations + digits[offsets[:-1]]
        has_payload = np.arange(len(stations)) == sender % max(len(stations), 1)
        routes = ids = pa.nulls(len(stations), pa.binary())
        if exchange.onward.hops_left:
            routes = to_binary_array(
                offsets, next_routes[unique_indices].astype(exchange.onward.route_type)
            )
        if exchange.is_exact:
            ids = to_binary_array(
                offsets, np.minimum.reduceat(self._owners, self._firsts)
            )
        return pa.table(
            {
                "sender": np.full(len(stations), sender, np.int32),
                "station": stations.astype(np.int32),
                "note": pa.array([None, payload], pa.binary()).take(
                    has_payload.view(np.int8)
                ),
                "routes": routes,
                "fingerprints": to_binary_array(offsets, fingerprints[unique_indices]),
                "ids": ids,
            }
        )

    def repeated(self, responses: pa.Table | None) -> np.ndarray:
        """Return a mask of windows that have another owner (a smaller one in an exact exchange)."""
        group_sizes = np.diff(self._firsts, append=len(self._order))
        min_owners = np.minimum.reduceat(self._owners, self._firsts)
        if self._exchange.is_exact:
            is_duplicate = self._owners > np.repeat(min_owners, group_sizes)
        else:
            is_duplicate = np.repeat(
                min_owners < np.maximum.reduceat(self._owners, self._firsts),
                group_sizes,
            )
        if responses is not None:
            packed, _ = _unpack_binary(responses.sort_by("station")["bits"], np.uint8)
            _, bit_positions = _bit_layout(
                np.bincount(self._parts[0][self._order[self._firsts]])
            )
            is_duplicate |= np.repeat(
                np.unpackbits(packed)[bit_positions].view(bool), group_sizes
            )
        in_input_order = np.empty(len(is_duplicate), bool)
        in_input_order[self._order] = is_duplicate
        return in_input_order


def _decode_requests(
    exchange: Exchange, requests: pa.Table
) -> tuple[Windows, np.ndarray]:
    """Decode a station's requests into their windows and the window count per request."""
    fingerprints, sizes = _unpack_binary(
        requests["fingerprints"], exchange.fingerprint_type
    )
    routes = np.zeros(len(fingerprints), np.uint32)
    if exchange.hops_left:
        routes, _ = _unpack_binary(requests["routes"], exchange.route_type)
    if exchange.is_exact:
        owners, _ = _unpack_binary(requests["ids"], np.int64)
    else:
        owners = np.repeat(requests["sender"].to_numpy(), sizes)
    return Windows(exchange, routes, fingerprints, owners), sizes


def _forward_requests(exchange: Exchange, requests: pa.Table) -> pa.Table:
    return _decode_requests(exchange, requests)[0].questions(
        requests["station"][0].as_py()
    )


def _build_responses(
    exchange: Exchange, requests: pa.Table, responses: pa.Table | None
) -> pa.Table:
    windows, sizes = _decode_requests(exchange, requests)
    offsets, bit_positions = _bit_layout(sizes)
    padded = np.zeros(8 * offsets[-1], bool)
    padded[bit_positions] = windows.repeated(responses)
    bits = to_binary_array(offsets, np.packbits(padded))
    return requests.select(["sender", "station", "note"]).append_column("bits", bits)


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of values and the value count per row."""
    data, offsets = text_bytes(column.combine_chunks())
    values = np.frombuffer(data, dtype)
    return values, np.diff(offsets) // values.itemsize


def _bit_layout(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return byte offsets and bit positions for rows of ``sizes`` bits, padded to whole bytes."""
    offsets = sizes_to_offsets((sizes + 7) // 8)
    return offsets, concat_ranges(8 * offsets[:-1], sizes)
