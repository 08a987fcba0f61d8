"""Built-in jobs that convert a data directory's holiday and sales data to and from other formats."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date
from tillroll.sources.datasets import HOLIDAY_RESPONSES, read_dataset, read_raw_sales
from tillroll.sources.scratch import scratch_folder

# The retail chain's country, and the reference year whose holiday calendar applies to all years.
COUNTRY = "XA"
CALENDAR_YEAR = 2024
