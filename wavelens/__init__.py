"""wavelens: Spark-native analytics for repeated surveys delivered in quarterly waves.

Raw wave files with drifting schemas are harmonised into one typed table, audited for missing
values and repeated keys, filtered to an analytic population by ordered rules, described with
distributed statistics, segmented with k-means and modelled with linear and random-forest
regression, all as DataFrame operators that run on the caller's SparkSession.
"""

from wavelens.spec import LABOUR_SURVEY, SurveySpec

__all__ = ["LABOUR_SURVEY", "SurveySpec"]
