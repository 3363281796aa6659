"""claimfreq: claim-frequency modelling and model evaluation as Spark jobs.

The package turns a raw motor-insurance policy file and claim ledger into a
modelling portfolio, profiles it, fits Poisson / negative-binomial / binomial /
Gaussian GLMs and Poisson boosted trees as distributed aggregations, scores
policies and compares models by deviance, Gini, AUC, gains and calibration.
Every operator takes and returns Spark DataFrames; policy rows never reach the
Spark driver, only small fitted summaries do.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
