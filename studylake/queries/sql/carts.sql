SELECT {optional_int: courseid}, {text: orderid coursename}, {money: discount sellmoney},
       {time: createtime}, {label: dt dn}
FROM {records: cart_log}
