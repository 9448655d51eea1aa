"""Models of the road network.

Location-specific parameters are learnt as tables of per-location statistics, which grow with the
network and stay distributed. Global parameters are a small set of weights fitted with MLlib.
"""
