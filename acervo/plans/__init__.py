"""The court-decision pipeline: rules, checks, layered build, reports and runnable jobs."""
