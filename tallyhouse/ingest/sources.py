"""Registry of the sources ingested during a refresh, keyed by name."""

from tallyhouse.ingest.budget import BUDGET
from tallyhouse.ingest.ledger import LEDGER
from tallyhouse.ingest.sensors import SENSOR
from tallyhouse.ingest.time_tracking import TIME

SOURCES = {source.name: source for source in (BUDGET, LEDGER, SENSOR, TIME)}
