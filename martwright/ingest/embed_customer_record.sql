-- Every transaction with the fields of its customer, if there is one.
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, c_custkey IS NOT NULL AS has_customer,
    c_custkey AS customer__c_custkey, c_name AS customer__c_name,
    c_mktsegment AS customer__c_mktsegment, c_acctbal AS customer__c_acctbal
FROM orders LEFT JOIN customer ON c_custkey = o_custkey
