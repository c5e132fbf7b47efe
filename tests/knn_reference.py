"""Brute-force nearest neighbours, the reference answer for small test inputs."""


def brute_force_knn(points, queries, features, k, exclude_self=False):
    """Compare every query with every point."""
    import numpy as np

    P = points.select("pid", *features).toPandas()
    Q = queries.select("qid", *features).toPandas()
    pv, qv = P[list(features)].to_numpy(float), Q[list(features)].to_numpy(float)
    out = []
    for qi, qid in enumerate(Q["qid"]):
        d = np.sqrt(((pv - qv[qi]) ** 2).sum(axis=1))
        order = sorted(range(len(P)), key=lambda i: (d[i], P["pid"].iloc[i]))
        order = [i for i in order if not (exclude_self and P["pid"].iloc[i] == qid)][:k]
        out += [(int(qid), r + 1, int(P["pid"].iloc[i]), float(d[i])) for r, i in enumerate(order)]
    return out
