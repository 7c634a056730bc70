"""All-to-all exchange between many nodes without shuffling a quadratic number of records.

Rows are packed into batches, and no node sends or receives more than ``FAN_OUT`` batches per hop. Each hop replaces one
more digit of a row's current node id with that of its destination, as in a butterfly network, so two hops support 67
million nodes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelsift.operators.arrays import to_values

FAN_OUT = 8192
# Maximum number of partitions. With more nodes than this, each task processes several sequentially.
MOST_TASKS = 100_000


def dealt(rows: DataFrame, number: str, nodes: int) -> GroupedData:
    """Repartition and group rows by the zero-based node id in the column named by ``number``."""
    return rows.repartitionById(min(nodes, MOST_TASKS), number).groupBy(number)


def opened(parcels: pa.Table) -> pa.Table:
    """Unpack one node's message batches into a table of rows."""
    return pa.Table.from_struct_array(parcels["contents"].combine_chunks().flatten())


def route_messages(
    senders: GroupedData,
    build_messages: Callable[[pa.Table], pa.Table],
    schema: str,
    source_col: str,
    destination_col: str,
    nodes: int,
) -> GroupedData:
    """Route the ``schema`` rows that ``build_messages`` emits per source, returning batches grouped by destination."""
    batch_schema = StructType.fromDDL(f"node int, contents array<struct<{schema}>>")
    arrow_schema = to_arrow_schema(batch_schema)

    def route_hop(
        grouped: GroupedData, get_rows: Callable[[pa.Table], pa.Table], stride: int
    ) -> GroupedData:
        def pack(group: pa.Table) -> pa.Table:
            rows = get_rows(group)
            next_hops = (
                to_values(rows[destination_col]) // stride * stride
                + to_values(rows[source_col]) % stride
            )
            order = np.argsort(next_hops, kind="stable")
            node_ids, offsets = np.unique(next_hops[order], return_index=True)
            packed = pa.StructArray.from_arrays(
                [column.take(order).combine_chunks() for column in rows],
                rows.column_names,
            )
            return pa.table(
                [
                    node_ids,
                    pa.ListArray.from_arrays(np.append(offsets, len(rows)), packed),
                ],
                schema=arrow_schema,
            )

        return dealt(grouped.applyInArrow(pack, batch_schema), "node", nodes)

    strides = [1]
    while strides[-1] * FAN_OUT < nodes:
        strides.append(strides[-1] * FAN_OUT)
    for stride in reversed(strides):
        senders = route_hop(senders, build_messages, stride)
        build_messages = opened
    return senders
