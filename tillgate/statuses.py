"""Job statuses recorded in the ledger and the allowed transitions between them."""

RECEIVED = "RECEIVED"
PROCESSING = "PROCESSING"
PROCESSED = "PROCESSED"
REPORTING = "GENERATING REPORT"
COMPLETE = "INGESTION COMPLETE"
FAILED = "FAILED DUE TO ERROR"
INVALID_NAME = "MERCHANT_ID INVALID"
PENDING = "PENDING"

UNFINISHED = (RECEIVED, PROCESSING, PROCESSED, REPORTING)

# The status that a queued job transitions to when a worker claims it.
CLAIM_TRANSITIONS = {RECEIVED: PROCESSING, PROCESSED: REPORTING, PENDING: PROCESSING}

# The valid next statuses for each status. None represents a job that has no status yet.
ALLOWED_TRANSITIONS = {
    None: (RECEIVED, INVALID_NAME),
    RECEIVED: (PROCESSING, INVALID_NAME),
    PROCESSING: (PROCESSED, FAILED),
    PROCESSED: (REPORTING,),
    REPORTING: (COMPLETE, FAILED),
}
