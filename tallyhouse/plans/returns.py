"""Export each sender's invalid records with their original columns and rejection reasons. Nothing else is stored."""

from tallyhouse.contracts import Contract, Registry
from tallyhouse.operators.validation import select_rejected, validate_rows
from tallyhouse.scratch import materialize, materialize_compactly, scratch_scope
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.reports import write_rejects


def write_reject_files(
    inbox: Inbox, contract: Contract | Registry, reject_folder: str
) -> int:
    """Write a reject file for each delivery that has invalid records, and return the rejected record count.

    A corrected reject file can be resubmitted as is. Files from an earlier run are left in place.
    """
    with scratch_scope(inbox.spark):
        deliveries = inbox.listed(
            inbox.openable_rows(materialize_compactly(inbox.listing()))
        )
        rejected_df = select_rejected(
            validate_rows(inbox.read(deliveries, contract), contract)
        )
        rejected_df = materialize(
            rejected_df.select("delivery", "original", "rejection_reason")
        )
        write_rejects(rejected_df, deliveries, reject_folder)
        return rejected_df.count()
