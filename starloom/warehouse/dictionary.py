"""Data dictionary for the warehouse and mart layers, tables and columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.warehouse import model

LAYER_DESCRIPTIONS = {
    model.WAREHOUSE: "Conformed star schema over both source systems, with amounts in BRL.",
    model.SALES_MART.name: "Sales mart: what sells, to whom, where, through whom and when.",
    model.SUPPLY_MART.name: "Supply mart: what is bought, from whom and at what cost.",
    model.LOGISTICS_MART.name: "Logistics mart: freight and lead times, without personal profiles.",
}

TABLE_DESCRIPTIONS = {
    model.DAY.table: "One row per calendar day, with Brazilian national holidays.",
    model.LOCALITY.table: "One row per retail neighbourhood and per export destination city.",
    model.PRODUCT.table: "One row per version of a product from either catalogue.",
    model.CUSTOMER.table: "One row per version of a customer from either system.",
    model.SUPPLIER.table: "One row per supplier from either system.",
    model.SELLER.table: "One row per employee of the export system.",
    model.CARRIER.table: "One row per company that ships export orders.",
    model.SALES.table: "One row per line of a retail sale or an export order.",
    model.PURCHASES.table: "One row per line of a retail purchase.",
    model.DELIVERIES.table: "One row per export order, so that its freight counts once.",
}

# Conformed columns have the same meaning in every table that contains them.
COLUMN_DESCRIPTIONS = {
    "origin": "Source system: RETAIL or EXPORT. Source ids are unique only within it.",
    "date_key": "The day as the number YYYYMMDD.",
    "calendar_date": "The day as a date.",
    "year": "Calendar year; in a fact, that of the sale or order, by which it is partitioned.",
    "semester": "Half of the year, 1 or 2.",
    "quarter": "Quarter of the year, 1 to 4.",
    "month": "Month of the year, 1 to 12.",
    "month_name": "Portuguese name of the month.",
    "day": "Day of the month.",
    "weekday": "Day of the week, from 1 for Sunday to 7 for Saturday.",
    "weekday_name": "Portuguese name of the weekday.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    "is_holiday": "Whether the day is a national holiday by law.",
    "is_optional_day": "Whether the day is Carnival or Corpus Christi, on which work is optional.",
    "holiday_name": "Name of the holiday or optional day off.",
    "locality_sk": "Surrogate key of the locality.",
    "neighbourhood_id": "Number of the neighbourhood in the retail system; null for destinations.",
    "neighbourhood": "Name of the neighbourhood.",
    "city_zone": "Part of the city in which the neighbourhood lies.",
    "postcode": "Lowest postcode among the neighbourhood's streets.",
    "city": "Name of the city.",
    "city_key": "A destination's city without case and accents, under which spellings merge.",
    "region": "A destination's region as the order has it; empty if the order has none.",
    "state_code": "Abbreviation of the state or region.",
    "state_name": "Name of the state.",
    "country": "Name of the country, in Portuguese where the source label is known.",
    "municipality_code": "Official code of the Brazilian municipality.",
    "population": "Inhabitants of the whole municipality; do not add it up over localities.",
    "population_year": "Year of the population figure.",
    "product_sk": "Surrogate key of the product version.",
    "product_id": "Number of the product in its source system, the same in all versions.",
    "product_name": "Name of the product.",
    "category": "Category of the product.",
    "price": "List price in the source system's currency.",
    "discontinued": "Whether the product is no longer offered.",
    "version": "Number of the version, from 1.",
    "valid_from": "First day on which the version holds.",
    "valid_to": "Last day on which the version holds; null for the current one.",
    "is_current": "Whether this is the member's current version.",
    "customer_sk": "Surrogate key of the customer version.",
    "customer_id": "Number of the customer in its source system, the same in all versions.",
    "customer_name": "Name of the customer.",
    "masked_tax_id": "Tax id with all but its last two characters hidden.",
    "person_type": "1 for a private person, 2 for a company; null for export customers.",
    "sex": "Sex as recorded by the retail system.",
    "marital_status": "Marital status as recorded by the retail system.",
    "income_band": "Range of a private customer's income; the amount itself is not stored.",
    "birth_date": "Date of birth.",
    "supplier_sk": "Surrogate key of the supplier.",
    "supplier_id": "Number of the supplier in its source system.",
    "supplier_name": "Name of the supplier.",
    "seller_sk": "Surrogate key of the seller.",
    "seller_id": "Number of the employee in the export system.",
    "seller_name": "First and family name of the seller.",
    "job_title": "Position of the seller.",
    "hire_date": "Day on which the seller was hired.",
    "boss_id": "Number of the employee to whom the seller reports.",
    "carrier_sk": "Surrogate key of the carrier.",
    "carrier_id": "Number of the shipper in the export system.",
    "carrier_name": "Name of the carrier.",
    "phone": "Telephone number of the carrier.",
    "sale_sk": "Surrogate key of the sales line.",
    "purchase_sk": "Surrogate key of the purchase line.",
    "delivery_sk": "Surrogate key of the delivery.",
    "line_id": "Number of the line in the retail system; null for export lines.",
    "order_id": "Number of the sale or order in its source system.",
    "purchase_id": "Number of the purchase in the retail system.",
    "sale_date_key": "Day of the sale or export order.",
    "invoice_date_key": "Day of the invoice or shipment; null while there is none.",
    "order_date_key": "Day on which the order was placed.",
    "entry_date_key": "Day on which the goods arrived; null while they are pending.",
    "ship_date_key": "Day on which the order was shipped; null while it is not.",
    "currency": "Currency of the source document. The stored amounts are always BRL.",
    "rate": "BRL per USD applied to the line: the buy rate in force on the order day.",
    "quantity": "Units; negative for returns.",
    "unit_price": "Price of one unit in BRL. Not additive.",
    "unit_cost": "Cost of one unit in BRL. Not additive.",
    "discount_pct": "Discount as a fraction of gross. Not additive.",
    "gross": "Amount before discount in BRL.",
    "discount": "Discount in BRL.",
    "net": "Gross minus discount in BRL.",
    "freight": "Freight for the whole order in BRL.",
    "item_count": "Number of lines in the order; null if it has none.",
    "lead_days": "Days from order to shipment; null while unshipped.",
}


def with_comments(df: DataFrame) -> DataFrame:
    """Add missing column comments from the data dictionary; they persist in Parquet metadata."""
    uncommented = [field.name for field in df.schema if "comment" not in field.metadata]
    commented = {
        name: F.col(name).alias(name, metadata={"comment": COLUMN_DESCRIPTIONS[name]})
        for name in uncommented
        if name in COLUMN_DESCRIPTIONS
    }
    return (
        df.select(*(commented.get(name, name) for name in df.columns))
        if commented
        else df
    )
