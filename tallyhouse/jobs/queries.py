"""Entry points that run a batch job against a source location and return its result.

Each job writes to a new store in the session's scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_revenue, zero_if_null, total
from tallyhouse.jobs import bulk_load, provision, writes
from tallyhouse.jobs.refresh import Refresh, load_dimension, refresh
from tallyhouse.model import operational, star
from tallyhouse.model.table import Table
from tallyhouse.operators.counting import count_rows_per_table
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.warehouse import LiveWarehouse, StoredWarehouse
from tallyhouse.reports.dashboard import build_dashboard_table
from tallyhouse.sources.locations import open_source
from tallyhouse.sources.scratch import scratch_location
from tallyhouse.sources.tables import Tables
