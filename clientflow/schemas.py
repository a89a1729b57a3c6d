"""Explicit schemas of the three layers; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

# The eight columns of a delivered transaction file, in file order.
RAW_COLUMNS = [
    "client_id",
    "month_date_transaction",
    "registration_month_date",
    "product_type",
    "direction",
    "client_action",
    "is_approved",
    "total_value",
]

BRONZE_TEXT = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

BRONZE = StructType(
    BRONZE_TEXT.fields
    + [
        StructField("source_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("received_at", TimestampType(), True),
    ]
)

# Column and table comments stored with the declared tables.
SILVER = StructType(
    [
        StructField("id", LongType(), False, {"comment": "Identificador único da transação (PK)"}),
        StructField("client_id", LongType(), False, {"comment": "Identificador único do cliente (PJ)"}),
        StructField("month_date_transaction", IntegerType(), False, {"comment": "Mês em que a transação aconteceu (1,2,3)"}),
        StructField("registration_month_date", IntegerType(), False, {"comment": "Mês em que o cliente criou a conta (1,2,3)"}),
        StructField("product_type", StringType(), False, {"comment": "Qual o produto utilizado na transação"}),
        StructField("direction", StringType(), False, {"comment": "IN = recurso entrando | OUT = recurso saindo da conta"}),
        StructField("client_action", BooleanType(), False, {"comment": "TRUE = ativa (ação do cliente) | FALSE = passiva (movimento automático)"}),
        StructField("is_approved", BooleanType(), False, {"comment": "TRUE = transação aprovada | FALSE = transação com falha"}),
        StructField("total_value", MONEY, False, {"comment": "Valor movimentado pela transação (em reais)"}),
        StructField("is_activity_transaction_banking", BooleanType(), False, {"comment": "TRUE = transação válida para Banking PJ ativo | FALSE = demais casos"}),
    ]
)
SILVER_COMMENT = "Tabela Silver: transações de Banking PJ padronizadas e tratadas"
SILVER_COLUMNS = [f.name for f in SILVER.fields]

GOLD = StructType(
    [
        StructField("client_id", LongType(), False, {"comment": "Identificador único do cliente"}),
        StructField("month_date_transaction", IntegerType(), False, {"comment": "Mês de referência das transações"}),
        StructField("registration_month_date", IntegerType(), False, {"comment": "Mês em que o cliente abriu a conta"}),
        StructField("total_tpv_in_banking", MONEY, True, {"comment": "Valor financeiro que entrou (IN) de transações aprovadas Banking PJ"}),
        StructField("total_tpv_out_banking", MONEY, True, {"comment": "Valor que saiu (OUT) de transações aprovadas Banking PJ"}),
        StructField("total_tpv_in_outros", MONEY, True, {"comment": "Valor que entrou (IN) de transações aprovadas que não são Banking"}),
        StructField("total_tpv_out_outros", MONEY, True, {"comment": "Valor que saiu (OUT) de transações aprovadas que não são Banking"}),
        StructField("is_active_banking", BooleanType(), True, {"comment": "TRUE para identificar se o cliente foi ativo em transações aprovadas de Banking no mês"}),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]
GOLD_KEY = ["client_id", "month_date_transaction"]
