"""Several Bloom filters of different shapes, built or probed in one pass over the keys."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_from_arrays,
)

from editscreen.operators.bloom import (
    HASH_FAMILIES,
    WORD_BITS,
    WORD_ROW_BYTES,
    BloomFilter,
    FilterShape,
    join_bit,
    merge_words,
    pack_words,
)
from editscreen.session import fits_broadcast


@dataclass(frozen=True)
class FilterBank:
    """Named Bloom filters that share a hash family and a word table with an extra ``filter_name`` column."""

    shapes: Mapping[str, FilterShape]
    words: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, shapes: Mapping[str, FilterShape]
    ) -> FilterBank:
        """Build one filter per shape, each containing all non-null values of the ``key`` column."""
        keys, positions = _explode_by_filter(
            rows.select(key).filter(f"`{key}` IS NOT NULL"), key, shapes
        )
        bits_df = keys.withColumn(
            "position",
            expr(f"explode(slice(array({', '.join(positions)}), 1, _hash_count))"),
        )
        return cls(shapes, pack_words(bits_df, "filter_name"))

    def __getitem__(self, name: str) -> BloomFilter:
        return BloomFilter(
            self.shapes[name],
            self.words.filter(col("filter_name") == name).drop("filter_name"),
        )

    def names(self) -> DataFrame:
        """Return one row per filter, containing its ``filter_name``."""
        return self.words.sparkSession.range(1).select(
            explode(lit(list(self.shapes))).alias("filter_name")
        )

    def like(self, name: str) -> FilterBank:
        """Return the named filter and all compatible filters, which map keys to the same bit positions."""
        return self._only(
            [
                other
                for other, shape in self.shapes.items()
                if shape.places_keys_like(self.shapes[name])
            ]
        )

    def merged_into(self, name: str) -> BloomFilter:
        """Return the union of the named filter and all compatible filters."""
        return BloomFilter(self.shapes[name], merge_words(self.like(name).words))

    def set_bits(self) -> DataFrame:
        """Return the ``set_bits`` count of each non-empty filter."""
        return self.words.groupBy("filter_name").agg(
            expr("sum(bit_count(bits)) AS set_bits")
        )

    def probe(self, rows: DataFrame, key: str) -> DataFrame:
        """Return each row once per filter, with ``filter_name`` and ``hit``. Input keys must be distinct.

        Filters are probed in groups that each fit in a broadcast. A filter too large to broadcast uses a shuffle join.
        """
        results = [
            rows.selectExpr("*", "'' AS filter_name", "false AS hit").filter("false")
        ]
        for names in self._groups():
            if self[names[0]].is_small:
                results.append(self._only(names)._probe_together(rows, key))
            else:
                results.append(
                    self[names[0]].probe(
                        rows.withColumn("filter_name", lit(names[0])), key, None
                    )
                )
        return reduce(DataFrame.unionByName, results)

    def _groups(self) -> list[list[str]]:
        groups, word_count = [], 0
        for name, shape in self.shapes.items():
            word_count += shape.word_count
            if not groups or not fits_broadcast(
                self.words.sparkSession, word_count * WORD_ROW_BYTES
            ):
                groups.append([])
                word_count = shape.word_count
            groups[-1].append(name)
        return groups

    def _only(self, names: list[str]) -> FilterBank:
        if len(names) == len(self.shapes):
            return self
        words = self.words.filter(col("filter_name").isin(names))
        return FilterBank({name: self.shapes[name] for name in names}, words)

    def _probe_together(self, rows: DataFrame, key: str) -> DataFrame:
        """Probe the filters as a single concatenated bit array that is broadcast once."""
        word_offsets = map_from_arrays(
            lit(list(self.shapes)), lit(_word_offsets(self.shapes))
        )
        words = broadcast(
            self.words.select(
                word_offsets[col("filter_name")] + col("word_index"), "bits"
            )
        )
        probed_df, local_positions = _explode_by_filter(rows, key, self.shapes)
        positions = {
            f"_position{seed}": expr(f"_first_word * {WORD_BITS} + {pos}")
            for seed, pos in enumerate(local_positions)
        }
        probed_df = probed_df.withColumns(positions)
        bit_conditions = []
        for seed, position in enumerate(positions):
            probed_df, is_set = join_bit(probed_df, position, words)
            bit_conditions.append(f"({is_set} OR {seed} >= _hash_count)")
        return probed_df.select(
            *rows.columns,
            "filter_name",
            expr(" AND ".join(bit_conditions)).alias("hit"),
        )


def _word_offsets(shapes: Mapping[str, FilterShape]) -> list[int]:
    return list(accumulate((shape.word_count for shape in shapes.values()), initial=0))[
        :-1
    ]


def _explode_by_filter(
    rows: DataFrame, key: str, shapes: Mapping[str, FilterShape]
) -> tuple[DataFrame, list[str]]:
    """Hash each row's key once, then explode to one row per filter.

    Also returns SQL expressions for the key's bit positions. Only the first ``_hash_count`` apply to a given filter.
    """
    families = {shape.hash_family for shape in shapes.values()}
    if len(families) != 1:
        raise ValueError(
            f"the filters of a bank share one hash family, got {sorted(families)}"
        )
    hash_cols = [
        f"_hash{seed}"
        for seed in range(max(shape.hash_count for shape in shapes.values()))
    ]
    filter_specs = [
        {
            "filter_name": name,
            "_size": shape.size,
            "_hash_count": shape.hash_count,
            "_first_word": word_offset,
        }
        for (name, shape), word_offset in zip(shapes.items(), _word_offsets(shapes))
    ]
    fields = "filter_name: STRING, _size: BIGINT, _hash_count: INT, _first_word: BIGINT"
    hashed_df = HASH_FAMILIES[families.pop()](rows, key, hash_cols)
    exploded_df = hashed_df.select(
        "*",
        inline(from_json(lit(json.dumps(filter_specs)), f"ARRAY<STRUCT<{fields}>>")),
    )
    return exploded_df, [f"pmod({name}, _size)" for name in hash_cols]
