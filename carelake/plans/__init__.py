"""Reports, staffing analytics, the batch refresh and the ingestion run."""
