"""Writers of the daily history, the catalog, the quarantine and the run report."""
