"""Schema contracts (column names and types) for the published tables."""

FACT_ORDERS = {
    "fct_primary_key": "string",
    "cust_surr_id": "string",
    "order_id": "string",
    "customer_id": "string",
    "order_date_id": "int",
    "ship_date_id": "int",
    "ship_mode": "string",
    "emp_id": "string",
    "location_surr_id": "string",
    "prod_surr_id": "string",
    "sales": "decimal(20,2)",
    "quantity": "bigint",
    "cost_percent": "decimal(3,2)",
    "updated_at": "timestamp_ntz",
}

DIM_CUSTOMERS_HISTORY = {
    "cust_surr_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "int",
    "updated_at": "timestamp_ntz",
}

DIM_PRODUCTS_HISTORY = {
    "prod_surr_id": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "valid_from": "timestamp_ntz",
    "is_current": "int",
    "valid_to": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

DIM_EMPLOYEES_HISTORY = {
    "emp_surr_id": "string",
    "emp_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "level": "string",
    "state": "string",
    "age": "bigint",
    "hire_date": "date",
    "job_title": "string",
    "status": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "int",
    "updated_at": "timestamp_ntz",
}

DIM_LOCATION = {
    "location_surr_id": "string",
    "country_region": "string",
    "state": "string",
    "city": "string",
    "postal_code": "string",
    "region": "string",
}

DIM_DATE = {
    "date_id": "int",
    "date_day": "date",
    "yr": "int",
    "quarter_of_yr": "int",
    "mth": "int",
    "wk_of_yr": "int",
    "day_of_wk": "int",
    "day_name": "string",
    "weekend_flag": "int",
    "holiday_flag": "int",
    "refreshed_at": "timestamp_ntz",
}
