"""tenure: early-signal retention analytics on Spark.

Given a log of timestamped events per entity (pull requests per contributor,
orders per customer, product events per user), the package profiles and cleans
the raw table, freezes each entity at its N-th event, builds features from
those first events, labels whether the entity came back within a fixed window
(dropping entities whose outcome cannot be observed yet), and then splits,
trains, tunes, evaluates and explains classifiers on the result.

Everything is expressed with the DataFrame API and MLlib so that it runs
unchanged from a laptop to a large cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
