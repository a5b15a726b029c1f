"""Ad hoc tabulations whose row, column and measure names are resolved from free-form input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators import admissions
from wardlens.operators.labels import resolve_name
from wardlens.operators.months import last_months
from wardlens.rules import TOTAL
from wardlens.runtime import materialize

# Supported dimensions and measures, mapped to their columns. Input names are matched in this order.
DIMENSIONS = {
    "Município": "codigo",
    "Capítulo_CID-10": "capitulo_cid10",
    "Faixa_etária": "faixa_etaria",
    "Sexo": "sexo",
    "Ano/mês_processamento": "periodo",
}
MEASURES = {
    "Internações": "internacoes",
    "Valor_total": "valor_total",
    "Média_permanência": "media_permanencia",
}


@dataclass(frozen=True)
class Request:
    """One measure grouped by `rows` and optional `columns`, filtered as in `tabulate_records`."""

    rows: str
    columns: str | None
    measure: str
    months: int | Sequence[str] = 6
    filters: Mapping[str, str | Sequence[str]] = field(default_factory=dict)

    def resolved(self) -> "Request":
        """Return a copy of the request with canonical dimension and measure names.

        Raises `UnknownName` for the first name that matches no option.
        """

        def resolve_dimension(name: str | None) -> str | None:
            return None if name is None else resolve_name(name, list(DIMENSIONS))

        return Request(
            resolve_dimension(self.rows),
            resolve_dimension(self.columns),
            resolve_name(self.measure, list(MEASURES)),
            self.months,
            {resolve_dimension(name): values for name, values in self.filters.items()},
        )


def run_request(records: DataFrame, request: Request) -> DataFrame:
    """Return `linha`, `coluna`, `medida` and `valor` for a request, with row and column totals.

    Names are resolved with `Request.resolved`.
    """
    request = request.resolved()
    axes = dict(zip(("linha", "coluna"), _request_dimensions(request)))
    filters = {DIMENSIONS[name]: values for name, values in request.filters.items()}
    return admissions.tabulate(records, axes, request.months, filters).select(
        "linha",
        "coluna" if request.columns else F.lit(TOTAL).alias("coluna"),
        F.lit(request.measure).alias("medida"),
        F.col(MEASURES[request.measure]).cast("double").alias("valor"),
    )


def run_requests(records: DataFrame, requests: Mapping[int, Request]) -> DataFrame:
    """Return the `run_request` result for one or more requests, with their numbers in `pedido`.

    Regardless of the number of requests, the records are shuffled once to pre-aggregate them by
    all requested dimensions. A single aggregation then rolls each cell up into the result rows
    and totals of the requests it matches.
    """
    requests = {number: request.resolved() for number, request in requests.items()}
    cells, latest_months = _aggregate_shared_cells(records, list(requests.values()))
    result_structs = []
    for index, (number, request) in enumerate(requests.items()):
        months = (
            latest_months[: request.months]
            if isinstance(request.months, int)
            else request.months
        )
        matches_request = F.col("passes")[index] & F.col("periodo").isin(list(months))
        row_dim, *column_dims = map(F.col, _request_dimensions(request))
        result_structs += [
            F.when(
                matches_request,
                _result_struct(number, request.measure, row_key, column_key),
            )
            for row_key in (row_dim, F.lit(TOTAL))
            for column_key in (*column_dims, F.lit(TOTAL))
        ]
    totals = (
        cells.select("*", F.inline(F.array(*result_structs)))
        .filter("pedido IS NOT NULL")
        .groupBy("pedido", "linha", "coluna", "medida")
        .agg(*admissions.measure_aggregates())
    )
    measure_values = (
        F.when(F.col("medida") == name, F.col(column).cast("double"))
        for name, column in MEASURES.items()
    )
    return admissions.with_mean_stay(totals).select(
        "pedido",
        "linha",
        "coluna",
        "medida",
        F.coalesce(*measure_values).alias("valor"),
    )


def _aggregate_shared_cells(
    records: DataFrame, requests: Sequence[Request]
) -> tuple[DataFrame, list[str]]:
    """Return the pre-aggregated cells and the latest months in descending order.

    The `passes` column holds one flag per request: whether the cell matches its filters.
    """
    predicates = [_passes_filters(request) for request in requests]
    dimensions = [name for request in requests for name in _request_dimensions(request)]
    lookbacks = [
        request.months for request in requests if isinstance(request.months, int)
    ]
    filtered_records = records
    # Records can only be filtered up front when every request lists its months explicitly.
    if not lookbacks:
        month_predicates = (
            admissions.has_value("periodo", request.months) for request in requests
        )
        filtered_records = records.filter(
            reduce(or_, map(and_, predicates, month_predicates))
        )
    cells = admissions.aggregate_current_records(
        records, filtered_records, dimensions, passes=F.array(*predicates)
    )
    if not lookbacks:
        return cells, []
    cells = materialize(cells)
    months = last_months(cells.dropna(subset=["periodo"]), max(lookbacks)).collect()
    return cells, [month for (month,) in months]


def _passes_filters(request: Request) -> Column:
    predicates = (
        admissions.has_value(DIMENSIONS[name], values)
        for name, values in request.filters.items()
    )
    return reduce(and_, predicates, F.lit(True))


def _request_dimensions(request: Request) -> list[str]:
    return [
        DIMENSIONS[name] for name in (request.rows, request.columns) if name is not None
    ]


def _result_struct(
    number: int, measure: str, row_key: Column, column_key: Column
) -> Column:
    fields = {
        "pedido": F.lit(number),
        "linha": row_key,
        "coluna": column_key,
        "medida": F.lit(measure),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))
