"""Sharded dense working vectors for iterative matrix factorisations.

A panel is a tall-and-skinny matrix with one row per column of a sparse matrix. In each sweep, every shard computes
its rows of a new panel from the existing panels and sends them to the bundles of blocks that use them. The block
products are summed within each bundle and then reduced by shard. The result is the panel's *image*.

Each panel is written to shared storage once, partitioned by shard, and read directly by that shard's tasks. A sweep
therefore shuffles only the latest panel and its image, and no state is lost if an executor fails. An image is
deleted once the next one is written, and shuffle files are deleted after each sweep. Only small aggregates, such as
inner products, are collected to the driver. Multiple matrices, identified by ``group``, share the same jobs.

Operations on all vectors at once, rather than on one narrow panel, process the slots in *waves*. Each wave's input
is deleted before the next wave starts, so the disk never holds two full copies. At that scale, the latest panel is
also written before the multiplication, so that bundles can read it from storage instead of through a shuffle.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, sequence, transform, xxhash64

from undertone.limits import BROADCAST_BYTES
from undertone.linalg.arrays import (
    from_bytes,
    lookup_indices,
    group_indices_by_value,
    to_bytes,
    to_matrix,
    to_vectors,
)
from undertone.linalg.matrix import (
    BlockedMatrices,
    Bundle,
    to_single_list_array,
    read_row,
)
from undertone.linalg.products import FAN_IN, VALUES_PER_ENTRY, block_count
from undertone.linalg.sparse import Block
from undertone.sources.scratch import ScratchTable

# Computes new panels from a group's existing panels and latest image. Must process each row independently.
Step = Callable[[int, list[np.ndarray]], list[np.ndarray]]
# Computes a small matrix from the panels and the latest image. Must be additive over any partitioning of the rows.
Measure = Callable[[list[np.ndarray]], np.ndarray]
Kernel = Callable[[Block, np.ndarray], np.ndarray]
Emit = Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch]

SHARD_BYTES = 64 << 20

# Approximate memory budget for the dense vectors of one bundle.
BUNDLE_BYTES = 256 << 20

# Maximum number of waves. Each wave has one slot per core, or more if needed to stay within this limit.
MAX_WAVES = 16

# Each of n bundles would read a whole stored panel to use about 1/sqrt(n) of it. Above this count, shuffle instead.
MAX_READERS = 36

MESSAGE_SCHEMA = "slot int, sender int, values binary"
SWEEP_OUTPUT_SCHEMA = "part int, slot int, group int, values binary, measured binary"
PANEL, IMAGE, LAYOUT = 0, 1, 2


class MatrixSize(NamedTuple):
    entries: int
    columns: int


class Panels:
    """Sharded panels for a set of matrices. Starts with no panels; ``start`` provides the initial image."""

    def __init__(
        self,
        matrices: BlockedMatrices,
        start: Callable[[DataFrame], DataFrame],
        measure_bytes: int,
    ):
        self._matrices = matrices
        self._measure_bytes = measure_bytes
        uses_df = matrices.column_uses()
        initial_df = start(uses_df.drop("bundle").distinct())
        cogrouped = (
            matrices.to_slots(uses_df)
            .groupBy("slot")
            .cogroup(matrices.to_slots(initial_df).groupBy("slot"))
        )
        schema = f"part int, slot int, group int, keys array<{matrices.column_type}>, routes binary, values binary"
        self._first = matrices.save(
            cogrouped.applyInArrow(_build_shard, schema), ("part", "slot")
        )
        layouts_df = self._first.rows.filter(col("part") == LAYOUT).drop(
            "part", "values"
        )
        self._shards = matrices.to_slots(layouts_df).persist()
        self._stored: list[ScratchTable] = []
        self._latest = self._first

    def sweep(
        self, step: Step, kernel: Kernel, measure: Measure, replace: bool = False
    ) -> dict[int, np.ndarray]:
        """Store the panels returned by ``step`` and compute the image of the last one.

        The image is the sum of ``kernel(block, panel)`` over all blocks. If ``replace`` is set, earlier panels are
        deleted. Returns ``measure`` of the new state for each group.
        """
        if replace and self._is_large():
            self._replace_in_waves(step)
            step, replace = _latest_image, False
        if self._sweeps_in_place():
            self._sweep_in_place(step, kernel, measure)
        else:
            self._stored.append(self._swept(step, kernel, measure, replace, keep=True))
        return self._totals(self._latest.rows.filter(col("part") == IMAGE))

    def advance(
        self, step: Step, kernel: Kernel, measure: Measure
    ) -> dict[int, np.ndarray]:
        """Run a ``sweep`` that measures the panel without storing it, for iterations that only need the image."""
        return self._totals(
            self._swept(step, kernel, measure, True, keep=False).rows.filter(
                col("part") == IMAGE
            )
        )

    def conclude(self, step: Step, store: bool = False) -> Step:
        """End the iteration and return a step that yields the one or two panels of ``step``. Others may be deleted.

        If ``store`` is set, the last panel is stored as the latest image regardless of its size.
        """
        if not (store or self._is_large()):
            return step
        self._replace_in_waves(step)
        return _all_panels

    def total(self, step: Step, measure: Measure) -> dict[int, np.ndarray]:
        """Apply ``measure`` to the panels of ``step`` and sum the results by group."""

        def measure_shard(
            shard: pa.RecordBatch, panels: list[np.ndarray]
        ) -> pa.RecordBatch:
            return shard.select(["slot", "group"]).append_column(
                "measured", [to_bytes(measure(panels))]
            )

        return self._totals(
            self._per_shard(step, measure_shard, "slot int, group int, measured binary")
        )

    def column_vectors(self, step: Step, slots: list[int] | None = None) -> DataFrame:
        """Return the last panel of ``step`` as ``(group, key, vector)``, optionally filtered by shard ``slots``."""
        schema = f"group int, key {self._matrices.column_type}, vector array<double>"

        def attach_keys(
            shard: pa.RecordBatch, panels: list[np.ndarray]
        ) -> pa.RecordBatch:
            return _to_keyed_batch(
                shard["group"][0], shard["keys"][0].values, panels[-1]
            )

        return self._per_shard(step, attach_keys, schema, "keys", slots=slots)

    def column_portions(self, step: Step) -> list[DataFrame]:
        """Return ``column_vectors`` as one DataFrame per wave."""
        return [
            self.column_vectors(step, wave)
            for wave in self._waves(self._matrices.shard_slots)
        ]

    def row_vectors(
        self, step: Step, kernel: Kernel, slots: Collection[int] | None = None
    ) -> DataFrame:
        """Return ``kernel(block, last panel of step)`` as one ``(group, key, vector)`` record per matrix row.

        If ``slots`` is given, only the rows of those bundles are included.
        """

        def multiply(
            slot: pa.Scalar, group: pa.Scalar, bundle: Bundle, panel: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for keys, indices, block in bundle.blocks():
                yield _to_keyed_batch(group, keys, kernel(block, _rows(panel, indices)))

        schema = f"group int, key {self._matrices.row_type}, vector array<double>"
        return self._with_bundles(step, multiply, schema, slots)

    def row_portions(self, step: Step, kernel: Kernel) -> list[DataFrame]:
        """Return ``row_vectors`` as one DataFrame per wave. Each shuffles only the vectors its bundles use."""
        return [
            self.row_vectors(step, kernel, set(wave))
            for wave in self._waves(self._matrices.bundle_slots)
        ]

    def image_products(self, scales: Sequence[np.ndarray]) -> DataFrame:
        """Multiply each matrix by its latest image and its ``scales``, returning ``(group, key, vector)``.

        Bundles read the image directly from storage, one shard at a time, so it is never copied or fully loaded.
        """
        open_bundle = self._matrices.open_bundle
        max_bytes = BUNDLE_BYTES
        layout_path, image_path = map(
            self._matrices.location, (self._first, self._latest)
        )

        def read_rows(bundle_slot: int, shard: int) -> np.ndarray:
            row = read_row(image_path, f"part={IMAGE}/slot={shard}", "values")
            return _rows(
                from_bytes(row["values"].as_buffer()),
                _read_used_row_indices(layout_path, bundle_slot, shard),
            )

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for slot, group in (
                pair
                for batch in batches
                for pair in zip(batch["slot"].to_pylist(), batch["group"])
            ):
                scale = scales[group.as_py()]
                for keys, product in open_bundle(slot).products(
                    partial(read_rows, slot), scale.size, max_bytes
                ):
                    yield _to_keyed_batch(group, keys, product * scale)

        return self._matrices.bundles.mapInArrow(
            multiply, f"group int, key {self._matrices.row_type}, vector array<double>"
        )

    def release_matrices(self) -> None:
        """Release the sparse matrices, keeping only the data that ``column_vectors`` needs."""
        self._matrices.release()

    def release_portion(self, number: int) -> None:
        """Delete the partitions backing the ``column_portions`` DataFrame at index ``number``."""
        self._give_up_shards(self._waves(self._matrices.shard_slots)[number])

    def release(self) -> None:
        self._give_up_panels()
        self._give_up_image()
        self._shards.unpersist()
        self._first.discard()

    def _waves(self, slots: list[int]) -> list[list[int]]:
        num_cores = self._matrices.spark.sparkContext.defaultParallelism
        wave_size = num_cores * math.ceil(len(slots) / num_cores / MAX_WAVES)
        return [
            slots[offset : offset + wave_size]
            for offset in range(0, len(slots), wave_size)
        ]

    def _is_large(self) -> bool:
        """Return whether the shards span multiple waves. With only one wave, no data can be deleted early."""
        return len(self._waves(self._matrices.shard_slots)) > 1

    def _sweeps_in_place(self) -> bool:
        """Return whether to sweep in place. The extra job pays off only when vector size drives the shard count."""
        num_bundles = len(self._matrices.bundle_slots)
        num_shards = len(self._matrices.shard_slots)
        return (
            self._is_large() and num_bundles < num_shards and num_bundles <= MAX_READERS
        )

    def _replace_in_waves(self, step: Step) -> None:
        """Replace all panels with those of ``step``, one wave at a time. The last panel becomes the image."""

        def serialize_panels(
            shard: pa.RecordBatch, panels: list[np.ndarray]
        ) -> pa.RecordBatch:
            values = [
                to_bytes(np.hstack([*panels[:-1], panels[-1][:, :0]])),
                to_bytes(panels[-1]),
            ]
            parts = pa.array([PANEL, IMAGE], pa.int32())
            return pa.record_batch(
                {
                    "part": parts,
                    "slot": pa.repeat(shard["slot"][0], 2),
                    "values": values,
                }
            )

        table = None
        for wave in self._waves(self._matrices.shard_slots):
            wave_df = self._per_shard(
                step, serialize_panels, "part int, slot int, values binary", slots=wave
            )
            if table:
                table.append(wave_df)
            else:
                table = self._matrices.save(wave_df, ("part", "slot"))
            self._give_up_shards(wave)
        self._give_up_panels()
        self._stored, self._latest = [table], table

    def _swept(
        self, step: Step, kernel: Kernel, measure: Measure, replace: bool, keep: bool
    ) -> ScratchTable:
        """Write the new image, plus the panel if ``keep`` is set, and delete the superseded data."""
        read_panels = self._reader()

        def reduce_shard(shard: pa.Table, products: pa.Table) -> pa.Table:
            panels = read_panels(shard)
            new_panels = step(shard["group"][0].as_py(), panels)
            panel = np.hstack(new_panels)
            image = _assemble_image(shard, products, new_panels[-1].shape)
            measured = measure([*([] if replace else panels[:-1]), panel, image])
            parts = [
                (IMAGE, to_bytes(image), to_bytes(measured)),
                *([(PANEL, to_bytes(panel), None)] if keep else []),
            ]
            part_ids, values, sums = zip(*parts)
            keys = {
                name: pa.repeat(shard[name][0], len(parts))
                for name in ("slot", "group")
            }
            return pa.table(
                {
                    "part": pa.array(part_ids, pa.int32()),
                    **keys,
                    "values": values,
                    "measured": sums,
                }
            )

        def multiply(
            slot: pa.Scalar, group: pa.Scalar, bundle: Bundle, panel: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            return _build_product_messages(slot, bundle, kernel, panel)

        table = self._gathered(
            self._with_bundles(step, multiply, MESSAGE_SCHEMA), reduce_shard
        )
        if replace:
            self._give_up_panels()
        self._give_up_image()
        self._latest = table
        return table

    def _sweep_in_place(self, step: Step, kernel: Kernel, measure: Measure) -> None:
        """Write the panel and delete the previous image before multiplying. Only the products are shuffled."""

        def serialize_panels(
            shard: pa.RecordBatch, new_panels: list[np.ndarray]
        ) -> pa.RecordBatch:
            fields = {
                "values": [to_bytes(np.hstack(new_panels))],
                "width": [new_panels[-1].shape[1]],
            }
            return pa.record_batch(
                {"part": pa.array([PANEL], pa.int32()), "slot": shard["slot"], **fields}
            )

        panel_df = self._per_shard(
            step, serialize_panels, "part int, slot int, values binary, width bigint"
        )
        self._stored.append(self._matrices.save(panel_df, ("part", "slot")))
        self._give_up_image()
        read_panels = self._reader(with_image=False)
        open_bundle = self._matrices.open_bundle
        layout_path, panel_path = map(
            self._matrices.location, (self._first, self._stored[-1])
        )

        def read_last_panel(shard: int) -> np.ndarray:
            row = read_row(panel_path, f"part={PANEL}/slot={shard}", "values", "width")
            stacked = from_bytes(row["values"].as_buffer())
            return stacked[:, stacked.shape[1] - row["width"].as_py() :]

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for slot in (slot for batch in batches for slot in batch["slot"]):
                bundle, panel = open_bundle(slot.as_py()), None
                for shard, indices in group_indices_by_value(bundle.shards):
                    used_rows = _rows(
                        read_last_panel(shard),
                        _read_used_row_indices(layout_path, slot.as_py(), shard),
                    )
                    panel = (
                        np.empty((len(bundle.shards), used_rows.shape[1]))
                        if panel is None
                        else panel
                    )
                    panel[indices] = used_rows
                yield from _build_product_messages(slot, bundle, kernel, panel)

        def reduce_shard(shard: pa.Table, products: pa.Table) -> pa.Table:
            image = _assemble_image(
                shard, products, read_last_panel(shard["slot"][0].as_py()).shape
            )
            keys = {
                "part": pa.array([IMAGE], pa.int32()),
                "slot": shard["slot"],
                "group": shard["group"],
            }
            measured = measure([*read_panels(shard), image])
            return pa.table(
                {**keys, "values": [to_bytes(image)], "measured": [to_bytes(measured)]}
            )

        self._latest = self._gathered(
            self._matrices.bundles.mapInArrow(multiply, MESSAGE_SCHEMA), reduce_shard
        )

    def _gathered(
        self,
        products_df: DataFrame,
        reduce_shard: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> ScratchTable:
        """Cogroup each shard with its partial products, apply ``reduce_shard`` and write the result."""
        cogrouped = (
            self._shards.drop("keys")
            .groupBy("slot")
            .cogroup(self._matrices.to_slots(products_df).groupBy("slot"))
        )
        return self._matrices.save(
            cogrouped.applyInArrow(reduce_shard, SWEEP_OUTPUT_SCHEMA), ("part", "slot")
        )

    def _give_up_panels(self) -> None:
        while self._stored:
            self._stored.pop().discard()

    def _give_up_shards(self, slots: list[int]) -> None:
        for table, part in [
            *((table, PANEL) for table in self._stored),
            (self._latest, IMAGE),
        ]:
            table.discard_partitions(*((part, slot) for slot in slots))

    def _give_up_image(self) -> None:
        self._latest.discard_partitions((IMAGE,))

    def _reader(
        self, with_image: bool = True
    ) -> Callable[[pa.RecordBatch | pa.Table], list[np.ndarray]]:
        """Return an executor-side function that reads a shard's stored panels and, optionally, its latest image."""
        parts = [(table, f"part={PANEL}/") for table in self._stored]
        parts += [(self._latest, f"part={IMAGE}/")] if with_image else []
        locations = [(self._matrices.location(table), part) for table, part in parts]

        def read_panels(shard: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
            rows = (
                read_row(location, f"{part}slot={shard['slot'][0]}", "values")
                for location, part in locations
            )
            return [from_bytes(row["values"].as_buffer()) for row in rows]

        return read_panels

    def _per_shard(
        self,
        step: Step,
        emit: Emit,
        schema: str,
        *columns: str,
        slots: list[int] | None = None,
    ) -> DataFrame:
        read_panels = self._reader()
        shards_df = (
            self._shards.filter(col("slot").isin(slots)) if slots else self._shards
        )

        def process_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                yield emit(shard, step(shard["group"][0].as_py(), read_panels(shard)))

        return shards_df.select("slot", "group", *columns).mapInArrow(
            process_shards, schema
        )

    def _with_bundles(
        self,
        step: Step,
        process_bundle: Callable[..., Iterator[pa.RecordBatch]],
        schema: str,
        slots: Collection[int] | None = None,
    ) -> DataFrame:
        """Run ``process_bundle`` on each bundle, or those in ``slots``, with its rows of the last panel of ``step``."""
        open_bundle = self._matrices.open_bundle

        def scatter_rows(
            shard: pa.RecordBatch, panels: list[np.ndarray]
        ) -> pa.RecordBatch:
            routes = [
                (slot, rows)
                for slot, rows in _get_routes(shard)
                if slots is None or slot in slots
            ]
            return _build_messages(shard["slot"][0], routes, panels[-1])

        def process_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            state_by_slot = {}
            for message in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                slot = message["slot"][0]
                values = from_bytes(message["values"][0].as_buffer())
                if slot not in state_by_slot:
                    bundle = open_bundle(slot.as_py())
                    panel = np.empty((len(bundle.shards), values.shape[1]))
                    state_by_slot[slot] = (
                        message["group"][0],
                        bundle,
                        panel,
                        dict(group_indices_by_value(bundle.shards)),
                    )
                *_, panel, indices_by_shard = state_by_slot[slot]
                panel[indices_by_shard[message["sender"][0].as_py()]] = values
            for slot, (group, bundle, panel, _) in state_by_slot.items():
                yield from process_bundle(slot, group, bundle, panel)

        messages_df = self._matrices.to_slots(
            self._per_shard(step, scatter_rows, MESSAGE_SCHEMA, "routes")
        )
        return messages_df.join(
            self._matrices.bundles.hint("shuffle_hash"), "slot"
        ).mapInArrow(process_messages, schema)

    def _totals(self, shards: DataFrame) -> dict[int, np.ndarray]:
        """Sum ``measured`` by group, using tree aggregation until the partial sums are small enough to collect."""

        def merge_sums(parts: pa.Table) -> pa.Table:
            total = sum(
                from_bytes(part.as_buffer())
                for part in parts.sort_by("slot")["measured"]
            )
            return pa.table(
                {
                    "slot": parts["merged"][:1],
                    "group": parts["group"][:1],
                    "measured": [to_bytes(total)],
                }
            )

        sums_df = shards.select("slot", "group", "measured")
        num_parts = self._matrices.slot_count
        while num_parts > 1 and num_parts * self._measure_bytes > BROADCAST_BYTES.of(
            self._matrices.spark
        ):
            merged_df = sums_df.withColumn("merged", expr(f"int(slot div {FAN_IN})"))
            sums_df = merged_df.groupBy("group", "merged").applyInArrow(
                merge_sums, sums_df.schema
            )
            num_parts = math.ceil(num_parts / FAN_IN)
        totals = {}
        collected = sums_df.toArrow().sort_by("slot")
        for group, part in zip(collected["group"].to_pylist(), collected["measured"]):
            totals[group] = totals.get(group, 0) + from_bytes(part.as_buffer())
        return totals


def random_vector(width: int, seed: int) -> Column:
    """Generate a vector of values in [-1, 1] from the ``column`` key and the seed, independent of partitioning."""
    key_hash = xxhash64("column", lit(seed))
    return transform(
        sequence(lit(1), lit(width)), lambda index: xxhash64(key_hash, index) / 2.0**63
    )


@contextmanager
def open_panels(
    entries: DataFrame,
    sizes: Sequence[MatrixSize],
    start: Callable[[DataFrame], DataFrame],
    width: int,
    capacity: int,
    result_width: int = 0,
    in_place: bool = False,
) -> Iterator[Panels]:
    """Store ``(group, row, column, weight)`` entries and yield panels of ``width`` vectors, ``capacity`` in total.

    ``start`` adds a ``vector`` of length ``width`` to a DataFrame of distinct ``group`` and ``column`` pairs.
    DataFrames derived from the panels may hold up to ``max(width, result_width)`` vectors and must be written before
    the context exits. Set ``in_place`` if bundles read those vectors through ``image_products``, in which case no
    bundle memory is reserved for them.
    """
    spark = entries.sparkSession
    max_width = max(width, result_width)
    entry_cost = max(1, max_width // VALUES_PER_ENTRY // 4)
    total_entries = max(1, sum(size.entries for size in sizes))
    min_blocks = [block_count(spark, size.entries * entry_cost) for size in sizes]
    bundle_width = 2 * width if in_place else max(2 * width, max_width)
    bundle_counts = [
        min(
            count,
            _bundle_count(spark, size, size.entries / total_entries, bundle_width),
        )
        for size, count in zip(sizes, min_blocks)
    ]
    block_counts = [
        count * math.ceil(required / count)
        for required, count in zip(min_blocks, bundle_counts)
    ]
    shard_counts = [
        max(count, math.ceil(8 * size.columns * capacity / SHARD_BYTES))
        for size, count in zip(sizes, bundle_counts)
    ]
    with ExitStack() as cleanup:
        matrices = BlockedMatrices(entries, block_counts, bundle_counts, shard_counts)
        cleanup.callback(matrices.release)
        panels = Panels(matrices, start, measure_bytes=16 * width * capacity)
        cleanup.callback(panels.release)
        yield panels


def _bundle_count(
    spark: SparkSession, size: MatrixSize, share: float, width: int
) -> int:
    """Return the number of bundles: one per core unless memory requires more, since each copies its columns' vectors.

    ``share`` is the matrix's fraction of the total work. By Heaps' law, each of n bundles uses about 1/sqrt(n) of
    the columns.
    """
    num_cores = max(2, math.ceil(share * spark.sparkContext.defaultParallelism))
    return num_cores * max(
        1, math.ceil((8 * size.columns * width / BUNDLE_BYTES) ** 2 / num_cores)
    )


def _latest_image(group: int, panels: list[np.ndarray]) -> list[np.ndarray]:
    return panels[-1:]


def _all_panels(group: int, panels: list[np.ndarray]) -> list[np.ndarray]:
    """Return all panels, skipping the zero-width placeholder written when a single panel is stored as the image."""
    return panels if panels[0].shape[1] else panels[1:]


def _build_shard(uses: pa.Table, first: pa.Table) -> pa.Table:
    """Build a shard's initial image and precompute the rows each bundle uses. Shards and bundles sort rows by key."""
    first = first.sort_by("column")
    keys = first["column"].combine_chunks()
    routes = np.sort(
        uses["bundle"].to_numpy().astype(np.int64) << 32
        | lookup_indices(uses["column"], keys)
    )
    return pa.table(
        {
            "part": pa.array([LAYOUT, IMAGE], pa.int32()),
            **{name: pa.repeat(first[name][0], 2) for name in ("slot", "group")},
            "keys": pa.concat_arrays(
                [to_single_list_array(keys), to_single_list_array(keys[:0])]
            ),
            "routes": [routes.tobytes(), None],
            "values": [None, to_bytes(to_matrix(first["vector"]))],
        }
    )


def _get_routes(shard: pa.RecordBatch | pa.Table) -> list[tuple[int, np.ndarray]]:
    """Return ``(bundle slot, row indices)`` for each bundle that uses the shard, ordered by slot."""
    routes = np.frombuffer(shard["routes"][0].as_buffer(), np.int64)
    return [
        (slot, routes[indices] & 0xFFFFFFFF)
        for slot, indices in group_indices_by_value(routes >> 32)
    ]


def _read_used_row_indices(
    layout_path: str, bundle_slot: int, shard: int
) -> np.ndarray:
    """Read the indices of the shard rows that a bundle uses from the stored layout."""
    routes = np.frombuffer(
        read_row(layout_path, f"part={LAYOUT}/slot={shard}", "routes")[
            "routes"
        ].as_buffer(),
        np.int64,
    )
    return routes[routes >> 32 == bundle_slot] & 0xFFFFFFFF


def _rows(matrix: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Select rows by ascending, distinct indices, avoiding a copy when all rows are selected."""
    return matrix if len(places) == len(matrix) else matrix.take(places, axis=0)


def _build_messages(
    sender: pa.Scalar, routes: list[tuple[int, np.ndarray]], matrix: np.ndarray
) -> pa.RecordBatch:
    slots = pa.array([slot for slot, _ in routes], pa.int32())
    values = pa.array([to_bytes(matrix[rows]) for _, rows in routes], pa.binary())
    return pa.record_batch(
        {"slot": slots, "sender": pa.repeat(sender, len(slots)), "values": values}
    )


def _build_product_messages(
    slot: pa.Scalar, bundle: Bundle, kernel: Kernel, panel: np.ndarray
) -> Iterator[pa.RecordBatch]:
    product = np.zeros_like(panel)
    for _, indices, block in bundle.blocks():
        product[indices] = _rows(product, indices) + kernel(
            block, _rows(panel, indices)
        )
    for route in group_indices_by_value(bundle.shards):
        yield _build_messages(slot, [route], product)


def _assemble_image(
    shard: pa.Table, products: pa.Table, shape: tuple[int, ...]
) -> np.ndarray:
    image = np.zeros(shape)
    for (_, rows), values in zip(
        _get_routes(shard), _decode_messages(products), strict=True
    ):
        image[rows] += values
    return image


def _decode_messages(messages: pa.Table) -> list[np.ndarray]:
    """Decode messages in sender order, so that floating-point sums are deterministic."""
    return [
        from_bytes(messages["values"][i].as_buffer())
        for i in np.argsort(messages["sender"].to_numpy()).tolist()
    ]


def _to_keyed_batch(
    group: pa.Scalar, keys: pa.Array, matrix: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "group": pa.repeat(group, len(matrix)),
            "key": keys,
            "vector": to_vectors(matrix),
        }
    )
