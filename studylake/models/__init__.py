"""Models of learners, questions, carts and courseware. Each is trained, stored and applied with Spark."""
