"""The three weather table specs (current, forecast, location) and the condition catalogue."""

from __future__ import annotations

from meteoflow.operators.spec import ColumnSpec, TableSpec

# Current conditions: one row per city record.
CURRENT_SPEC = TableSpec("current", (
    ColumnSpec("location_id", "city_key", "STRING"),
    ColumnSpec("date", "current.last_updated", "DATE", transformation="extract_date", validation="validate_date"),
    ColumnSpec("last_updated", "current.last_updated", "DATETIME", validation="validate_timestamp"),
    ColumnSpec("temp_c", "current.temp_c", "FLOAT", validation="validate_temperature_celsius"),
    ColumnSpec("temp_f", "current.temp_f", "FLOAT", validation="validate_temperature_fahrenheit"),
    ColumnSpec("is_day", "current.is_day", "BOOLEAN", validation="validate_boolean"),
    ColumnSpec("condition_text", "current.condition.text", "STRING"),
    ColumnSpec("condition_code", "current.condition.code", "INTEGER"),
    ColumnSpec("batch_id", "batch_id", "STRING"),
    ColumnSpec("load_dt", "load_dt", "TIMESTAMP"),
))

# One row per element of forecast.forecastday.
FORECAST_SPEC = TableSpec("forecast", (
    ColumnSpec("location_id", "city_key", "STRING"),
    ColumnSpec("date", "forecast.forecastday[].date", "DATE", validation="validate_date"),
    ColumnSpec("date_epoch", "forecast.forecastday[].date_epoch", "BIGINT"),
    ColumnSpec("maxtemp_c", "forecast.forecastday[].day.maxtemp_c", "FLOAT", validation="validate_temperature_celsius"),
    ColumnSpec("maxtemp_f", "forecast.forecastday[].day.maxtemp_f", "FLOAT", validation="validate_temperature_fahrenheit"),
    ColumnSpec("mintemp_c", "forecast.forecastday[].day.mintemp_c", "FLOAT", validation="validate_temperature_celsius"),
    ColumnSpec("mintemp_f", "forecast.forecastday[].day.mintemp_f", "FLOAT", validation="validate_temperature_fahrenheit"),
    ColumnSpec("avgtemp_c", "forecast.forecastday[].day.avgtemp_c", "FLOAT", validation="validate_temperature_celsius"),
    ColumnSpec("avgtemp_f", "forecast.forecastday[].day.avgtemp_f", "FLOAT", validation="validate_temperature_fahrenheit"),
    ColumnSpec("maxwind_mph", "forecast.forecastday[].day.maxwind_mph", "FLOAT"),
    ColumnSpec("maxwind_kph", "forecast.forecastday[].day.maxwind_kph", "FLOAT"),
    ColumnSpec("totalprecip_mm", "forecast.forecastday[].day.totalprecip_mm", "FLOAT"),
    ColumnSpec("totalprecip_in", "forecast.forecastday[].day.totalprecip_in", "FLOAT"),
    ColumnSpec("totalsnow_cm", "forecast.forecastday[].day.totalsnow_cm", "FLOAT"),
    ColumnSpec("avgvis_km", "forecast.forecastday[].day.avgvis_km", "FLOAT"),
    ColumnSpec("avgvis_miles", "forecast.forecastday[].day.avgvis_miles", "FLOAT"),
    ColumnSpec("avghumidity", "forecast.forecastday[].day.avghumidity", "INTEGER", validation="validate_humidity"),
    ColumnSpec("daily_will_it_rain", "forecast.forecastday[].day.daily_will_it_rain", "BOOLEAN", validation="validate_boolean"),
    ColumnSpec("daily_chance_of_rain", "forecast.forecastday[].day.daily_chance_of_rain", "INTEGER"),
    ColumnSpec("daily_will_it_snow", "forecast.forecastday[].day.daily_will_it_snow", "BOOLEAN", validation="validate_boolean"),
    ColumnSpec("daily_chance_of_snow", "forecast.forecastday[].day.daily_chance_of_snow", "INTEGER"),
    ColumnSpec("condition_text", "forecast.forecastday[].day.condition.text", "STRING"),
    ColumnSpec("condition_code", "forecast.forecastday[].day.condition.code", "INTEGER"),
    ColumnSpec("uv", "forecast.forecastday[].day.uv", "FLOAT"),
    ColumnSpec("batch_id", "batch_id", "STRING"),
    ColumnSpec("load_dt", "load_dt", "TIMESTAMP"),
))

# One row per city record.
LOCATION_SPEC = TableSpec("location", (
    ColumnSpec("location_id", "city_key", "STRING"),
    ColumnSpec("name", "location.name", "STRING"),
    ColumnSpec("region", "location.region", "STRING"),
    ColumnSpec("country", "location.country", "STRING"),
    ColumnSpec("latitude", "location.lat", "FLOAT", validation="validate_latitude"),
    ColumnSpec("longitude", "location.lon", "FLOAT", validation="validate_longitude"),
    ColumnSpec("timezone_id", "location.tz_id", "STRING", validation="validate_timezone"),
    ColumnSpec("localtime_epoch", "location.localtime_epoch", "BIGINT"),
    ColumnSpec("localtime", "location.localtime", "DATETIME"),
    ColumnSpec("batch_id", "batch_id", "STRING"),
    ColumnSpec("load_dt", "load_dt", "TIMESTAMP"),
))

SPECS = {"current": CURRENT_SPEC, "forecast": FORECAST_SPEC, "location": LOCATION_SPEC}

# Weather condition catalogue of the feeds: text and code of each condition.
CONDITION_CATALOGUE = [
    ("Clear", 2100),
    ("Few clouds", 2101),
    ("Broken clouds", 2102),
    ("Overcast", 2103),
    ("Mist", 2110),
    ("Light showers", 2120),
    ("Steady rain", 2121),
    ("Downpour", 2122),
    ("Thundery spells", 2130),
    ("Sleet", 2140),
    ("Light snow", 2141),
    ("Heavy snow", 2142),
]
CONDITION_TEXTS = [t for t, _ in CONDITION_CATALOGUE]
CONDITION_CODES = [c for _, c in CONDITION_CATALOGUE]
