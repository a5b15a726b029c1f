"""Input table readers. Explicit schemas keep codes as strings and avoid schema inference jobs."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.runtime import repartition_for_parallelism
from wardlens.sources.files import exists, read_csv

SCHEMAS = {
    "ibge_municipios": (
        "codigo string, codigo_ibge string, municipio string, regiao_imediata string,"
        " regiao_intermediaria string, mesorregiao string"
    ),
    "ibge_populacao": (
        "codigo string, codigo_ibge string, municipio string, populacao bigint, ano int"
    ),
    "cnes_leitos": "codigo string, municipio string, leitos_existentes bigint, leitos_sus bigint",
    "sih_internacoes_mes": "codigo string, municipio string, periodo string, internacoes double",
    "sih_valor_mes": "codigo string, municipio string, periodo string, valor_total decimal(16,2)",
    "sih_permanencia_mes": (
        "codigo string, municipio string, periodo string, media_permanencia decimal(8,2)"
    ),
    "sih_cid_capitulo": (
        "codigo string, municipio string, capitulo_cid10 string, internacoes double"
    ),
    "sih_uf_mes": "codigo string, uf string, periodo string, internacoes double",
    "sih_aih": (
        "n_aih bigint, versao int, arquivo string, codigo string, capitulo_cid10 string,"
        " faixa_etaria string, sexo string, especialidade string, dias_permanencia int,"
        " valor_total decimal(16,2), recebido_em timestamp_ntz"
    ),
    "arquivos_brutos": (
        "arquivo_id bigint, formato string, tipo string, competencia string,"
        " recebido_em timestamp_ntz, corpo binary"
    ),
    "cnes_paginas": (
        "pagina_id bigint, codigo string, tipo_unidade int, deslocamento int,"
        " recebido_em timestamp_ntz, corpo string"
    ),
    "vocabulario": "chave string, lista string, rotulo string",
    "numeros_publicados": "nome string, valor bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`, falling back to `<name>.csv`."""
    path = f"{data_dir}/{name}"
    if exists(spark, f"{path}.parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")
    if exists(spark, f"{path}.csv"):
        return read_csv(spark, f"{path}.csv", SCHEMAS[name])
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw downloads from a landing directory into the landed files schema.

    Paths must match `<folder>/<tipo>/<competencia>/<arquivo_id>.<formato>`, optionally with `.gz`.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/*/*")
    return files.selectExpr("*", "reverse(split(path, '/')) AS parts").selectExpr(
        "bigint(split_part(parts[0], '.', 1)) AS arquivo_id",
        "lower(split_part(parts[0], '.', 2)) AS formato",
        "parts[2] AS tipo",
        "parts[1] AS competencia",
        "cast(modificationTime AS timestamp_ntz) AS recebido_em",
        "content AS corpo",
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed HTML, JSON and CSV files, partitioned for parallel parsing."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "arquivos_brutos"), "arquivo_id"
    )


def read_registry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed facility registry pages, partitioned for parallel parsing."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "cnes_paginas"), "pagina_id"
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a stream, processing new files in micro-batches."""
    # By default the file source drops late-arriving files dated over a week before the newest.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file when the path is a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
