"""Shapes shared by the whole library: the cell schema and the feed layout."""

from __future__ import annotations

from pyspark.sql import types as T

ROWKEY = "rowkey"
FAMILY = "family"
QUALIFIER = "qualifier"
VALUE = "value"
TS = "ts"
RANGE_ID = "range_id"

CELL_COLUMNS = [ROWKEY, FAMILY, QUALIFIER, VALUE, TS]
CELL_KEY = [ROWKEY, FAMILY, QUALIFIER]

CELL_SCHEMA = T.StructType(
    [
        T.StructField(ROWKEY, T.StringType()),
        T.StructField(FAMILY, T.StringType()),
        T.StructField(QUALIFIER, T.StringType()),
        T.StructField(VALUE, T.StringType()),
        T.StructField(TS, T.TimestampNTZType()),
    ]
)

STORED_SCHEMA = T.StructType(CELL_SCHEMA.fields + [T.StructField(RANGE_ID, T.IntegerType())])

DEFAULT_FAMILY = "d"

# Columns of the segmentation feed, in their export order.  The first four are
# the parts of the composite row key, in key order.
FEED_COLUMNS = [
    "cod_sistema_origem",
    "num_cpf_cnpj_contrato",
    "cod_operadora",
    "cod_conta_contrato_dl",
    "num_ntc",
    "cod_segmentacao_im",
    "dsc_nome_segmentacao_im",
    "dat_reference",
    "cod_cluster_im",
    "dsc_cluster_im",
    "dsc_cluster_complementar_im",
]
KEY_PARTS = FEED_COLUMNS[:4]
KEY_SEPARATOR = "|"

# Qualifier name of each feed column, as the example load query renames them.
FEED_QUALIFIERS = {
    "cod_sistema_origem": "origin",
    "num_cpf_cnpj_contrato": "numCpf",
    "cod_operadora": "operatorCode",
    "cod_conta_contrato_dl": "contractNumber",
    "num_ntc": "cellPhone",
    "cod_segmentacao_im": "codDefault",
    "dsc_nome_segmentacao_im": "dscDefault",
    "dat_reference": "datReferenc",
    "cod_cluster_im": "codCluster",
    "dsc_cluster_im": "descCluster",
    "dsc_cluster_complementar_im": "descClusterCompl",
}


def utf8_sorted(names):
    """Names sorted by their UTF-8 bytes, the order Spark compares strings in."""
    return sorted(names, key=lambda n: n.encode("utf-8"))


# The qualifier columns of an extract, in name order.
QUALIFIERS = utf8_sorted(FEED_QUALIFIERS.values())
