"""The datasets and reports, one plan-building function per dataset."""
