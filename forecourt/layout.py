"""Schemas for the price files and the typed price table."""

# The fields of a record, in file order.
FIELDS = (
    "region_code",
    "state",
    "city",
    "station",
    "tax_id",
    "street",
    "street_number",
    "address_note",
    "neighborhood",
    "postal_code",
    "product",
    "collected_on",
    "sale_price",
    "purchase_price",
    "price_unit",
    "brand",
)

# Required header names, by field. The headers of the other fields are not validated.
HEADERS = {
    "state": "Estado - Sigla",
    "city": "Municipio",
    "station": "Revenda",
    "neighborhood": "Bairro",
    "product": "Produto",
    "sale_price": "Valor de Venda",
    "brand": "Bandeira",
}

NAME_COLUMNS = ("state", "city", "station", "neighborhood", "product", "brand")
PRICE_COLUMNS = (
    "state",
    "city",
    "station",
    "neighborhood",
    "product",
    "price",
    "brand",
)
PRICE_TYPE = "decimal(12,4)"
CENTS_TYPE = "decimal(12,2)"
TRACED_PRICE_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{name} {PRICE_TYPE if name == 'price' else 'string'}" for name in PRICE_COLUMNS
)

# The main fuels as spelled in the source files, in report order.
GASOLINE = "GASOLINA"
ETHANOL = "ETANOL"
DIESEL = "DIESEL"
DIESEL_S10 = "DIESEL S10"
MAIN_FUELS = (GASOLINE, ETHANOL, DIESEL, DIESEL_S10)
