"""DataFrame -> DataFrame operators: harmonisation, validation, population rules, quality
audits, statistics, sampling, features, segmentation, regression and error analysis."""
