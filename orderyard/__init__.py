"""orderyard: order warehouse, customer, transaction, tweet, text and
versioned-record analytics as Spark DataFrame jobs."""
