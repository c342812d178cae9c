"""A Spark data source for a JSON REST API, with filter pushdown.

The API responds to a GET request with an array of records and supports four query parameters::

    select=entryId,invoiceNumber   filter=entryId ge 7 and order eq 'A-1'   orderby=entryId [desc]   limit=1000

Each partition reads a range of a unique integer key using keyset pagination.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import count
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.http import Client
from tablewright.sources.pacing import Dispatcher

# Maps Spark filter types to the API's comparison operators.
_FILTER_OPERATORS = {
    datasource.EqualTo: "eq",
    datasource.GreaterThan: "gt",
    datasource.GreaterThanOrEqual: "ge",
    datasource.LessThan: "lt",
    datasource.LessThanOrEqual: "le",
}
# Longer conditions might exceed the URL length limit, so they are not pushed down.
_MAX_CONDITION_LENGTH = 1000


@dataclass(frozen=True)
class RemoteTable:
    """A table served by a REST ``endpoint``, with a ``schema`` that uses the API's field names.

    The API can filter on ``key`` and on the ``filterable`` fields. ``parameters`` maps fields to the dedicated query
    parameters used for equality filters on them instead. The key space is split into up to ``n_ranges`` partitions,
    which share the client's rate limit.
    """

    endpoint: str
    schema: str
    key: str
    client: Client
    filterable: Collection[str] = ()
    parameters: Mapping[str, str] = field(default_factory=dict)
    n_ranges: int = 16
    page_rows: int = 1000

    def read(
        self,
        spark: SparkSession,
        condition: Column | str = "true",
        fields: Sequence[str] = (),
    ) -> DataFrame:
        """Read the key and ``fields`` (all by default) of the records matching a ``condition`` on those columns.

        Supported predicates are pushed down to the API, and Spark evaluates the rest. Requests are sent every time the
        DataFrame is evaluated. After a transient error, only the failed page is retried, according to the client's
        retry policy. A page that still cannot be fetched fails the job.
        """
        table = self
        source_name = f"remote_{uuid.uuid4().hex}"
        full_schema = StructType.fromDDL(self.schema)
        read_schema = StructType(
            [
                full_schema[column]
                for column in dict.fromkeys([self.key, *(fields or full_schema.names)])
            ]
        )

        # Options must be strings and appear in query plans, so capture the transport and credentials in the class.
        class Source(DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def schema(self) -> StructType:
                return read_schema

            def reader(self, schema: StructType) -> DataSourceReader:
                return _RemoteTableReader(table, schema)

        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(Source)
        # Spark shares one reader across all uses of a loaded source, so plan branches that pushed down different filters
        # would get each other's rows. observe() acts as a barrier that stops later filters from being pushed down.
        return (
            spark.read.format(source_name)
            .load()
            .where(condition)
            .observe(source_name, count("*").alias("n_records"))
        )


class _RemoteTableReader(DataSourceReader):
    def __init__(self, table: RemoteTable, schema: StructType):
        self._table, self._schema = table, schema
        self._conditions: list[str] = []
        self._parameters: dict[str, str] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Yield the filters Spark must evaluate, including pushed string filters, as the API may ignore case or padding."""
        for condition in filters:
            values = (
                condition.value
                if isinstance(condition, datasource.In)
                else [getattr(condition, "value", None)]
            )
            if not self._push(condition, values) or isinstance(values[0], str):
                yield condition

    def partitions(self) -> Sequence[InputPartition]:
        """Bisect the widest key range until there are enough. Bounds are existing keys, so gaps get no partition.

        Ranges that fit in a single page share the remaining partitions, so outlier keys cannot use them all up.
        """
        table = self._table
        key = self._table.key
        dispatcher = self._dispatcher()

        def fetch_keys(order_by: str, limit: int, *conditions: str) -> list[int]:
            records = self._ask(
                dispatcher, 1, conditions, select=key, orderby=order_by, limit=limit
            )
            return [record[key] for record in records[:limit]]

        large_ranges = list(zip(fetch_keys(key, 1), fetch_keys(f"{key} desc", 1)))
        small_ranges = []
        while large_ranges and len(large_ranges) + bool(small_ranges) < table.n_ranges:
            min_key, max_key = max(
                large_ranges, key=lambda bounds: bounds[1] - bounds[0]
            )
            if min_key >= max_key:
                break
            midpoint = (min_key + max_key) // 2
            large_ranges.remove((min_key, max_key))
            if lower_keys := fetch_keys(
                f"{key} desc",
                table.page_rows,
                f"{key} ge {min_key}",
                f"{key} le {midpoint}",
            ):
                (small_ranges if lower_keys[-1] == min_key else large_ranges).append(
                    (min_key, lower_keys[0])
                )
            if upper_keys := fetch_keys(
                key, table.page_rows, f"{key} gt {midpoint}", f"{key} le {max_key}"
            ):
                (small_ranges if upper_keys[-1] == max_key else large_ranges).append(
                    (upper_keys[0], max_key)
                )
        n_shared = min(table.n_ranges - len(large_ranges), len(small_ranges))
        partition_ranges = [[bounds] for bounds in large_ranges] + [
            small_ranges[i::n_shared] for i in range(n_shared)
        ]
        return [InputPartition(ranges) for ranges in sorted(partition_ranges) or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        dispatcher = self._dispatcher()
        for min_key, max_key in partition.value:
            yield from self._pages(dispatcher, min_key, max_key)

    def _pages(
        self, dispatcher: Dispatcher, min_key: int, max_key: int
    ) -> Iterator[pa.RecordBatch]:
        """Paginate through a key range. A partial page does not end it, since the API may enforce a lower page size."""
        table = self._table
        schema = to_arrow_schema(self._schema)
        query_params = {
            "select": ",".join(schema.names),
            "orderby": table.key,
            "limit": table.page_rows,
        }
        while min_key <= max_key:
            range_conditions = [
                f"{table.key} ge {min_key}",
                f"{table.key} le {max_key}",
            ]
            if not (
                records := self._ask(
                    dispatcher, table.n_ranges, range_conditions, **query_params
                )
            ):
                return
            keys = [record[table.key] for record in records]
            if keys != sorted(keys) or keys[0] < min_key or keys[-1] > max_key:
                raise ValueError(
                    f"{table.endpoint} does not keep to the range and order of {table.key}"
                )
            yield pa.record_batch(
                [_to_arrow_column(records, column) for column in schema], schema
            )
            min_key = keys[-1] + 1

    def _push(self, condition: Filter, values: Sequence) -> bool:
        operator = (
            "eq"
            if isinstance(condition, datasource.In)
            else _FILTER_OPERATORS.get(type(condition))
        )
        allowed_types = (int, str) if operator == "eq" else int
        if (
            operator is None
            or not values
            or not all(isinstance(value, allowed_types) for value in values)
        ):
            return False
        field_name = ".".join(condition.attribute)
        parameter = self._table.parameters.get(field_name)
        if (
            parameter
            and parameter not in self._parameters
            and isinstance(condition, datasource.EqualTo)
        ):
            self._parameters[parameter] = (
                values[0]
                if isinstance(values[0], str)
                else _format_filter_literal(values[0])
            )
            return True
        filter_expr = " or ".join(
            f"{field_name} {operator} {_format_filter_literal(value)}"
            for value in values
        )
        if (
            field_name not in (self._table.key, *self._table.filterable)
            or len(filter_expr) > _MAX_CONDITION_LENGTH
        ):
            return False
        self._conditions.append(f"({filter_expr})" if len(values) > 1 else filter_expr)
        return True

    def _dispatcher(self) -> Dispatcher:
        return Dispatcher(self._table.client.pace.persistent(), connections=1)

    def _ask(
        self,
        dispatcher: Dispatcher,
        parallelism: int,
        conditions: Sequence[str],
        **query_params: object,
    ) -> list[dict]:
        endpoint = self._table.endpoint
        client = self._table.client
        filter_expr = " and ".join([*self._conditions, *conditions])
        url = f"{endpoint}?{urlencode(self._parameters | query_params | ({'filter': filter_expr} if filter_expr else {}))}"
        host = urlsplit(endpoint).hostname or ""
        rate_limit = client.pace.rate_of(host) / parallelism
        ((_, response),) = dispatcher.run(
            [(0, host, rate_limit)], lambda _: client.attempt(url)
        )
        if response.status is None:
            raise ConnectionError(f"no reply from {url}", response.error)
        if not 200 <= response.status < 300:
            raise ConnectionError(f"status {response.status} from {url}")
        records = json.loads(response.content or b"null")
        if not isinstance(records, list):
            raise ValueError(f"no array of records from {url}")
        return records


def _format_filter_literal(value: int | str) -> str:
    """Format a value as a filter literal, escaping single quotes to prevent filter injection."""
    return (
        "'" + value.replace("'", "''") + "'"
        if isinstance(value, str)
        else json.dumps(value)
    )


def _to_arrow_column(records: list[dict], column: pa.Field) -> pa.Array:
    """Build an Arrow column by casting from JSON text, so numbers can become strings, and strings dates or numbers."""
    values = (record.get(column.name) for record in records)
    string_values = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return pa.array(string_values, pa.string()).cast(column.type)
