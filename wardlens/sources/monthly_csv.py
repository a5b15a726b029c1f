"""Parse and validate landed CSV files for the monthly fact table.

Column order varies between files, and invalid lines must be reported with a line number and a
reason. Spark's CSV reader supports neither, so lines are split with column expressions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import fits_decimal
from wardlens.functions.periods import is_period
from wardlens.functions.text import strip, strip_bom

KEY_COLUMNS = ("codigo", "periodo")
# Decimal (precision, scale) of each measure.
MEASURE_PRECISION_SCALE = {
    "internacoes": (10, 0),
    "valor_total": (16, 2),
    "media_permanencia": (8, 2),
}

_DELIMITED_FIELD_PATTERN = r'([ \t]*+(?:"[^"]*+")++[ \t]*+|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A\s*"(.*)"\s*\z'


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its raw `texto` and typed values or a `motivo`.

    The rejection reason is 'campos' for too many fields, 'chave' for an invalid code or month and
    'numero' for a measure that cannot be cast losslessly. Short lines are padded with nulls.
    """
    lines = _parse_fields_by_header(files)
    invalid_measures = (
        ~fits_decimal(F.col(name), *spec)
        for name, spec in MEASURE_PRECISION_SCALE.items()
    )
    reason = (
        F.when(F.col("overlong"), "campos")
        .when(
            F.expr("codigo IS NULL OR periodo IS NULL") | ~is_period(F.col("periodo")),
            "chave",
        )
        .when(reduce(or_, invalid_measures), "numero")
    )
    column_exprs = {name: name for name in KEY_COLUMNS}
    for name, (precision, scale) in MEASURE_PRECISION_SCALE.items():
        cast_expr = f"cast({name} AS decimal({precision},{scale}))"
        column_exprs[name] = cast_expr if scale else f"bigint({cast_expr})"
    return lines.withColumn("motivo", reason).selectExpr(
        "arquivo_id",
        "linha",
        *(
            f"if(motivo IS NULL, {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ),
        "motivo",
        "texto",
    )


def get_valid_lines(files: DataFrame) -> DataFrame:
    """Return the typed lines that pass `validate_lines`."""
    lines = validate_lines(files).drop("texto")
    # A plain filter would be pushed down below the parsing and re-split each line a dozen times.
    return lines.selectExpr("inline(if(motivo IS NULL, array(struct(*)), NULL))").drop(
        "motivo"
    )


def _parse_fields_by_header(files: DataFrame) -> DataFrame:
    text = strip_bom(F.make_valid_utf8(F.col("corpo").cast("string")))
    lines = (
        files.filter("formato = 'csv' AND tipo = 'fato_mensal'")
        .select("arquivo_id", F.split(text, r"\r?\n").alias("lines"))
        .withColumn("header", _split_fields(F.expr("lines[0]")))
        .selectExpr("arquivo_id", "header", "posexplode_outer(lines) AS (place, texto)")
        .filter("place > 0 AND texto != ''")
        .withColumn("fields", _split_fields(F.col("texto")))
    )
    return lines.selectExpr(
        "arquivo_id",
        "place + 1 AS linha",
        "texto",
        "size(fields) > size(header) AS overlong",
        *(
            f"nullif(get(fields, int(array_position(header, '{name}')) - 1), '') AS {name}"
            for name in (*KEY_COLUMNS, *MEASURE_PRECISION_SCALE)
        ),
    )


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return strip(
            F.when(field.rlike(_QUOTED_FIELD_PATTERN), unescaped).otherwise(field)
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_DELIMITED_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.transform(F.split(line, ","), strip)
    )
