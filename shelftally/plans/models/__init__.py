"""ML models. Each predictive model is evaluated on held-out data against a simple baseline.

Once the score is acceptable, pass ``hold_out=False`` to train on all months and forecast instead.
"""
