"""DataFrame-to-DataFrame jobs over records, cohorts and scores."""
