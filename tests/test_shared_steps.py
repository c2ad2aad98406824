"""Steps that many jobs share: what they leave out and what they don't do twice."""

from pyspark.sql import functions as F
from relaytide.operators.validate import message_verdicts, rejected_messages
from relaytide.sources.tables import read_table
from relaytide.spec import INVOICES


def test_rejected_messages_have_the_reasons_of_all_verdicts(spark, odd, small):
    for root in (odd, small):
        log = read_table(spark, root, "invoice_changes")
        some = message_verdicts(log, INVOICES).filter(~F.col("accepted")).select("_pub", "_seq", "reason").collect()
        assert some and sorted(some, key=str) == sorted(rejected_messages(log, INVOICES).select("_pub", "_seq", "reason").collect(), key=str)
