"""Text pieces for the DuckDB cross-check queries kept beside each job."""

from tablewright.functions.missing import NA_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def text_missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({_TOKENS}))"


def number_missing(col: str) -> str:
    return f"({col} IS NULL OR isnan({col}))"


CUSTOMERS_COMPLETE = " AND ".join(
    [f"NOT {text_missing(c)}" for c in ("name", "email", "ip_address", "city", "country")]
    + ["id IS NOT NULL", "batch IS NOT NULL", "loaded_at IS NOT NULL"])

PURCHASES_COMPLETE = " AND ".join(
    ["id IS NOT NULL", "customer_id IS NOT NULL", f"NOT {text_missing('product_name')}",
     f"NOT {number_missing('price')}", "quantity IS NOT NULL", "batch IS NOT NULL",
     "loaded_at IS NOT NULL"])

CARS_COMPLETE = " AND ".join(
    [f"NOT {text_missing(c)}" for c in ("registration", "car_make", "car_model", "color",
                                         "transmission", "fuel_type", "condition", "location")]
    + [f"NOT {number_missing(c)}" for c in ("car_model_year", "mileage", "price")])
