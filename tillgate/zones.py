"""Key prefixes of the storage zones under a bucket's root."""

LANDING = "rawFiles/"
INPUT = "inputFiles/"
ARCHIVE = "processedFiles/"
VALID = "validFiles/"
REJECT = "rejectFiles/"
SUMMARY = "summaryFiles/"
REPORTS = "reportPdfs/"
EARLIER_UPLOADS = "earlierUploads/"
OUTBOX = "outbox/"
TABLES = "tables/"

# The three CSV outputs written for every readable file.
OUTPUTS = (VALID, REJECT, SUMMARY)
