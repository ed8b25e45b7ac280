"""A segment tree for expressing point-in-interval joins as equi-joins.

Time points are integers that form the leaves of a binary tree. An interval decomposes into at most
two nodes per level, and contains a point if and only if one of those nodes is on the path from the
point's leaf to the root. Intervals can therefore be pre-aggregated per node, and each point looks
up one aggregate per level.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, expr, flatten


@dataclass(frozen=True)
class TimeTree:
    """A segment tree over time points 0 to ``last_moment``. Node n has children 2n and 2n + 1."""

    last_moment: int

    @property
    def forever(self) -> int:
        """The sentinel end of an open-ended interval, which is also the leaf ID of point 0."""
        return 1 << self.last_moment.bit_length()

    def above(self, time_point: str) -> Column:
        """Return the node IDs on the path from a time point's leaf to the root."""
        return expr(
            self._per_level(f"shiftright({time_point} + {self.forever}L, level)")
        )

    def covering(self, start: str, end: str) -> Column:
        """Return the node IDs that together cover the half-open interval ``[start, end)``."""
        first = f"shiftright({start} + {self.forever}L - 1, level) + 1"
        last = f"shiftright({end} + {self.forever}L, level) - 1"
        # Of a level's nodes fully inside the interval, only the first and last can lack a sibling.
        boundary_nodes = f"array(if(({first}) % 2 = 1, {first}, NULL), if(({last}) % 2 = 0, {last}, NULL))"
        nodes = self._per_level(f"if({first} <= {last}, {boundary_nodes}, array())")
        return array_compact(flatten(expr(nodes)))

    def _per_level(self, sql_expr: str) -> str:
        return f"transform(sequence(0, {self.last_moment.bit_length()}), level -> {sql_expr})"
