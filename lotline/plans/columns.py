"""Column names for the model-ready table."""

KEY_COLUMNS = ("listing_id",)
ROOM_COLUMNS = ("bed", "bath")
CITY_COLUMNS = ("state", "city")
MEASURE_COLUMNS = ("bed", "bath", "acre_lot", "house_size")
COORDINATE_COLUMNS = ("latitude", "longitude")

SCALED_COLUMNS = (*MEASURE_COLUMNS, *COORDINATE_COLUMNS)
UNSCALED_COLUMNS = ("is_near_store", "is_sold", "year_sold", "month_sold")
PREDICTORS = (*SCALED_COLUMNS, *UNSCALED_COLUMNS)
LABEL = "price"
MODEL_COLUMNS = (*PREDICTORS, LABEL)

# Input and output columns of the cleaning stage.
RAW_COLUMNS = (
    "price",
    "bed",
    "bath",
    "acre_lot",
    "zip_code",
    "house_size",
    "prev_sold_date",
)
CLEAN_COLUMNS = ("zip_code", *MODEL_COLUMNS, "price_imputed")
