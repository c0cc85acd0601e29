"""Order-book analytics and volatility forecasting on Apache Spark."""
