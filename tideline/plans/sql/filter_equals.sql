-- Page-view rows of the behaviour log.
SELECT * FROM user_behavior WHERE behavior = 'pv'
