"""Clean crowdfunding exports, profile them and forecast campaign success, on Spark."""

__version__ = "0.1.0"
