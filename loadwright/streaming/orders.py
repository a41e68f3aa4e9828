"""Bronze tables for the dealer and web order feeds."""

from pyspark.sql import DataFrame

from loadwright.functions.names import FORMAT_EXTENSIONS
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.bronze import TypedFileBronze

ORDER_TYPES = {
    "order_number": "string",
    "order_date": "date",
    "customer_account_number": "string",
    "customer_city": "string",
    "sub_total": "double",
}
WEB_ORDER_TYPES = ORDER_TYPES | {"tax_amount": "double", "freight_amount": "double"}


def read_orders(bronze: TypedFileBronze, types: dict[str, str]) -> DataFrame:
    """Read exactly the columns in `types` plus ingestion metadata, regardless of schema drift."""
    return bronze.read(types).select(*types, "_source_file", "_ingestion_time")


def dealer_orders(
    warehouse: Warehouse, name: str, folder: str, pattern: str = "*"
) -> TypedFileBronze:
    """Create the dealer job (known schema, many formats). Excel files are extracted separately."""
    excel_extensions = FORMAT_EXTENSIONS["excel"]
    return TypedFileBronze(
        warehouse, name, folder, pattern, excel_extensions, types=ORDER_TYPES
    )


def web_orders(
    warehouse: Warehouse, name: str, folder: str, pattern: str = "*"
) -> TypedFileBronze:
    """Create the web job. Infers the schema, as columns are added and reordered without notice."""
    return TypedFileBronze(warehouse, name, folder, pattern)
